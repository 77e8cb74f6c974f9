"""Reference SQL queries that define the expected results of some jobs independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_job_sql(job: Callable) -> str:
    """Load the DuckDB query equivalent to running a job with its default arguments.

    The query runs against views of the catalog's tables and is stored in `sql/` next to the job's
    module. Only jobs that do not decode payloads have one.
    """
    return (
        Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    ).read_text()
