"""Small records on any file system accessible through the session's Hadoop configuration."""

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

RECORD_FILE = "record.json"


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to the format that `pyarrow.fs` expects."""
    if hadoop_path.startswith("file:"):
        return hadoop_path.removeprefix("file:")
    return quote(re.sub("^s3a:", "s3:", hadoop_path), safe=":/@")


class RecordStore:
    """A directory of named, write-once records."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def arrow_address(self) -> str:
        """Return the fully qualified path in the format that `pyarrow.fs` expects."""
        return to_arrow_uri(self.address())

    def holds_file(self, name: str) -> bool:
        """Return whether `name` exists in the store as a file rather than a directory."""
        return self._system.isFile(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, or an empty list if the store is missing."""
        statuses = self._system.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Streaming jobs write one record per batch, so fetch all names from the JVM in one call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        # The listing has the format '{directory/name,directory/name}'.
        return [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]

    def read(self, name: str) -> str:
        """Read a record as text."""
        stream = self._system.open(self._child(f"{name}/{RECORD_FILE}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a record atomically. Raises `FileExistsError` if it already exists.

        A record is a directory with one file. On a POSIX file system, renaming a file would
        overwrite a concurrent writer's record, whereas a renamed directory ends up nested inside
        the existing one, which makes the conflict easy to detect.
        """
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(f"{temp_dir}/{RECORD_FILE}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        renamed = self._system.rename(self._child(temp_dir), self._child(name))
        if not renamed or self._system.exists(self._child(f"{name}/{temp_dir}")):
            raise FileExistsError(f"{self.address()}/{name}")

    def _child(self, name: str):
        return self._to_path(self._path, name)
