"""A Parquet payload table that supports bulk lookups without shuffling payload bytes.

The requested references are joined to a scan of only the `payload_ref` column to find each one's
file and row index. They are then repartitioned by file split, and each task reads and converts
only its requested rows. Files and row groups with no requested rows are skipped.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tiletotals.operators.codec import Conversion, convert_column
from tiletotals.sources import schemas
from tiletotals.sources.storage import RecordStore, to_arrow_uri
from tiletotals.workspace import estimate_input_bytes

CHUNK_BYTES = 4 * 1024**2
MIN_TASK_BYTES = 2 * 1024**2
MAX_TASK_BYTES = 64 * 1024**2

POSITION_COLUMNS = ["_file", "_part", "_row"]


class PayloadTable:
    """The payload tables of one or more catalog directories, with one row per `payload_ref`."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        reader = spark.read.schema(schemas.SCHEMAS[schemas.PAYLOADS])
        paths = [schemas.table_path(folder, schemas.PAYLOADS) for folder in folders]
        self._parts = [reader.parquet(path) for path in paths]
        self._addresses = [
            RecordStore(spark, folder).arrow_address() for folder in folders
        ]

    def rows(self) -> DataFrame:
        """Return the full table, for jobs that scan every payload."""
        return reduce(DataFrame.unionByName, self._parts)

    def places(self) -> DataFrame:
        """Return each `payload_ref` with its `POSITION_COLUMNS`.

        `_part` identifies a file split, which is a contiguous range of whole row groups.
        """
        position_exprs = [
            "file_path AS _file",
            "file_block_start AS _part",
            "row_index AS _row",
        ]
        select_exprs = [
            "payload_ref",
            *(f"_metadata.{expr}" for expr in position_exprs),
        ]
        return reduce(
            DataFrame.unionByName, [df.selectExpr(*select_exprs) for df in self._parts]
        )

    def attach(
        self, refs_df: DataFrame, conversion: Conversion, *extra_cols: str
    ) -> DataFrame:
        """Add the table's `extra_cols` and the converted payload to each row.

        Assumes that few rows share a `payload_ref`. An unmatched reference is treated as a null
        payload. On storage that only Hadoop can open, this falls back to a regular join, which
        gives the same result but shuffles the payload bytes.
        """
        payloads_df = self.rows().select("payload_ref", *extra_cols, "payload")
        if not all(map(_is_open_to_arrow, self._addresses)):
            joined_df = refs_df.join(payloads_df.hint("merge"), "payload_ref", "left")
            return convert_column(
                joined_df.select(*refs_df.columns, *extra_cols, "payload"), conversion
            )
        read_schema = to_arrow_schema(payloads_df.drop("payload_ref").schema)
        output_schema = conversion.schema_after(
            [*refs_df.schema, *payloads_df.schema[1:-1]]
        )

        def read_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            convert = conversion.start()
            for input_batch, payload_batch, payload_indices in _look_up(
                batches, read_schema
            ):
                added_cols = [payload_batch[name] for name in extra_cols] + convert(
                    payload_batch["payload"]
                )
                input_cols = input_batch.drop_columns(POSITION_COLUMNS).columns
                yield pa.record_batch(
                    input_cols + [col.take(payload_indices) for col in added_cols],
                    output_schema.names,
                )

        table_bytes = estimate_input_bytes(payloads_df)
        num_cores = refs_df.sparkSession.sparkContext.defaultParallelism
        # References are tiny compared with their payloads, so their size must not set parallelism.
        num_partitions = max(
            min(table_bytes // MIN_TASK_BYTES, 4 * num_cores),
            table_bytes // MAX_TASK_BYTES,
            1,
        )
        positions_df = refs_df.join(self.places(), "payload_ref", "left")
        partitioned_df = positions_df.repartition(
            num_partitions, "_file", F.coalesce("_part", F.hash("payload_ref"))
        )
        sorted_df = partitioned_df.sortWithinPartitions("_file", "_row")
        return sorted_df.select(*refs_df.columns, *POSITION_COLUMNS).mapInArrow(
            read_payloads, output_schema
        )


class _Cursor:
    """A forward-only Parquet reader that loads one chunk at a time and skips unused row groups."""

    def __init__(self, uri: str, schema: pa.Schema):
        filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(unquote(uri)))
        self.uri, self._schema = uri, schema
        self._file = pq.ParquetFile(
            path,
            filesystem=filesystem,
            buffer_size=CHUNK_BYTES,
            coerce_int96_timestamp_unit="us",
        )
        self._groups = list(
            map(self._file.metadata.row_group, range(self._file.num_row_groups))
        )
        self._starts = np.cumsum([0, *(group.num_rows for group in self._groups)])
        self._group = -1
        self._chunks = iter(())
        self._chunk = None
        self.end = 0

    def seek(self, row_index: int) -> None:
        """Load the chunk containing `row_index` and set `end` to its exclusive end index."""
        group_index = int(np.searchsorted(self._starts, row_index, "right")) - 1
        if group_index != self._group:
            group_metadata = self._groups[group_index]
            file_cols = self._file.schema_arrow.names
            batch_size = max(
                CHUNK_BYTES
                * group_metadata.num_rows
                // max(group_metadata.total_byte_size, CHUNK_BYTES),
                1,
            )
            read_cols = [name for name in self._schema.names if name in file_cols]
            self._chunks = self._file.iter_batches(
                batch_size, [group_index], read_cols, use_threads=False
            )
            self._group, self.end = group_index, self._starts[group_index]
        while row_index >= self.end:
            self._chunk = next(self._chunks)
            self.end += self._chunk.num_rows

    def take(self, row_indices: np.ndarray) -> pa.RecordBatch:
        """Return rows of the loaded chunk. Columns missing from the file are null, as in Spark."""
        return _cast_to_schema(
            self._chunk.take(row_indices - self.end + self._chunk.num_rows),
            self._schema,
        )


def _look_up(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Fetch the payload rows for input sorted by file and row index.

    Yields a slice of the input, the distinct payload rows that it references, and the indices
    that map each input row to its payload row.
    """
    cursor = None
    for batch in batches:
        file_uris = batch["_file"].fill_null("").dictionary_encode()
        file_ids = file_uris.indices.to_numpy()
        row_indices = batch["_row"].fill_null(0).to_numpy()
        start = 0
        while start < batch.num_rows:
            uri = file_uris[start].as_py()
            stop = np.searchsorted(file_ids, file_ids[start], "right")
            if uri:
                cursor = (
                    cursor if cursor and cursor.uri == uri else _Cursor(uri, schema)
                )
                cursor.seek(row_indices[start])
                stop = start + np.searchsorted(row_indices[start:stop], cursor.end)
            unique_row_indices, payload_indices = np.unique(
                row_indices[start:stop], return_inverse=True
            )
            payload_batch = (
                cursor.take(unique_row_indices)
                if uri
                else _cast_to_schema(batch.select(POSITION_COLUMNS)[:1], schema)
            )
            yield batch[start:stop], payload_batch, payload_indices
            start = stop


def _cast_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    batch_cols = batch.schema.names
    null_array = pa.nulls(batch.num_rows)
    columns = [
        batch[name] if name in batch_cols else null_array for name in schema.names
    ]
    return pa.record_batch(columns, schema.names).cast(schema)


def _is_open_to_arrow(address: str) -> bool:
    try:
        fs.FileSystem.from_uri(address)
    except (OSError, pa.ArrowException):
        return False
    return True
