"""Pure-Python reference implementations and test catalog builders."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
