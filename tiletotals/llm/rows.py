"""Shared helpers for keying documents, mapping over texts in Arrow batches, and filtering rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiletotals.operators.joins import fits_broadcast
from tiletotals.workspace import checkpoint

# Join key between documents and findings. Unlike `doc_id` it is never null, and rows share it only
# if both id and text match, so findings never reach the wrong row and duplicate texts cause no skew.
ROW_KEY = ["id_hash", "text_hash"]

SLICE_SIZE = 2 * 1024**2

Converter = Callable[[pa.RecordBatch], Sequence]


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the column expressions for `ROW_KEY`."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip([id_column, text_column], ROW_KEY)
    ]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY`, `doc_id` and the sanitized, non-null `text`."""
    return docs.select(*row_key(), "doc_id", sanitize_text())


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def map_slices(
    df: DataFrame,
    payload_column: str,
    keep_columns: Sequence[str],
    added_ddl: str,
    make_converter: Callable[[], Converter],
) -> DataFrame:
    """Map each row to one output row with `keep_columns` and the new columns in `added_ddl`.

    Each task calls `make_converter` once. The converter takes a batch slice and returns the new
    columns. To bound memory use, a slice has about `SLICE_SIZE` bytes or elements in
    `payload_column`.
    """
    schema = StructType(
        [df.schema[name] for name in keep_columns]
        + StructType.fromDDL(added_ddl).fields
    )
    added_schema = to_arrow_schema(StructType.fromDDL(added_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        convert = make_converter()
        for batch in batches:
            for chunk in _slice_batch(batch, payload_column):
                added_arrays = [
                    pa.array(data, dtype)
                    for data, dtype in zip(convert(chunk), added_schema.types)
                ]
                yield pa.record_batch(
                    [chunk[name] for name in keep_columns] + added_arrays,
                    names=schema.names,
                )
            # Workers are reused, so Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join a flat findings table on `ROW_KEY`, nesting the document columns in the struct `doc`."""
    findings = checkpoint(findings)
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("doc"))
    return keyed_docs.join(
        F.broadcast(findings) if fits_broadcast(findings) else findings, ROW_KEY, how
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in `rejected`."""
    return join_findings(docs, rejected.select(*ROW_KEY), "anti").select("doc.*")


def _slice_batch(batch: pa.RecordBatch, payload_column: str) -> list[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[payload_column].type)
        else pc.binary_length
    )
    sizes = length_fn(batch[payload_column]).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // SLICE_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
    return [
        batch[start:stop]
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    ]
