import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def corpus():
    """Path to a sample corpus of a thousand documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
