"""A payload store with one file per `payload_ref`, so sampling opens only the sampled files.

Executors access the files through `pyarrow.fs`, so the store can be a mounted directory or an
object store. Spark's `binaryFile` source would list the whole store and skip zero-byte files,
which are valid empty tiles.
"""

import hashlib
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.operators.codec import Conversion
from tiletotals.sources.storage import RecordStore

FILES_IN_MEMORY = 256
# Small reads are dominated by I/O latency, so each task runs several concurrently.
CONCURRENT_READS = 16


def file_name(payload_ref: str) -> str:
    """Return a payload's relative path. `payload_ref` is hashed because it may contain any text."""
    digest = hashlib.sha256(payload_ref.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"


def write_payload_files(payloads: DataFrame, store: str) -> int:
    """Write each non-null payload to a file and return the number written.

    Files become visible only when complete, so task failures and retries are safe.
    """
    store_uri = RecordStore(payloads.sparkSession, store).arrow_address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(store_uri)
        created_dirs = set()
        for batch in batches:
            for payload_ref, payload in zip(
                batch["payload_ref"].to_pylist(), batch["payload"]
            ):
                path = f"{root}/{file_name(payload_ref)}"
                parent_dir = path.rsplit("/", 1)[0]
                if parent_dir not in created_dirs:
                    filesystem.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(payload.as_buffer())
                filesystem.move(temp_path, path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    filesystem, root = fs.FileSystem.from_uri(store_uri)
    filesystem.create_dir(root)
    non_null_df = payloads.filter("payload IS NOT NULL").select(
        "payload_ref", "payload"
    )
    return (
        non_null_df.mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


class PayloadFiles:
    """Reads a payload store without listing it. Raises `FileNotFoundError` if it does not exist."""

    def __init__(self, spark: SparkSession, store: str):
        self._address = RecordStore(spark, store).arrow_address()
        filesystem, root = fs.FileSystem.from_uri(self._address)
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"there is no payload store at {store}")

    def attach(self, refs_df: DataFrame, conversion: Conversion) -> DataFrame:
        """Add the converted payload to each row, treating a missing file as a null payload.

        Assumes that few rows share a `payload_ref`. Each file is read and converted in the same
        task, so its bytes never enter the JVM.
        """
        store_uri = self._address
        output_schema = conversion.schema_after(refs_df.schema)

        def read_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(store_uri)
            convert = conversion.start()
            with ThreadPoolExecutor(CONCURRENT_READS) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, FILES_IN_MEMORY):
                        chunk = batch.slice(start, FILES_IN_MEMORY)
                        names = map(file_name, chunk["payload_ref"].to_pylist())
                        payloads = pool.map(
                            partial(_read_file_or_none, filesystem),
                            [f"{root}/{n}" for n in names],
                        )
                        converted_cols = convert(pa.array(payloads, pa.binary()))
                        yield pa.record_batch(
                            chunk.columns + converted_cols, output_schema.names
                        )

        # References are tiny compared with their payloads, so their size must not set parallelism.
        num_partitions = refs_df.sparkSession.sparkContext.defaultParallelism
        return refs_df.repartition(num_partitions).mapInArrow(
            read_payloads, output_schema
        )


def _read_file_or_none(system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with system.open_input_stream(path, compression=None) as file:
            return file.readall()
    except FileNotFoundError:
        return None
