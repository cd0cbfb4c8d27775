"""Small-file and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

MAX_FILE_AGE_SETTING = "spark.stayledger.maxFileAge"


def get_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return the file source options for streaming landing files.

    Spark ignores files older than ``maxFileAge`` relative to the newest file, and tracks all other file names in
    memory. There is effectively no age limit unless ``spark.stayledger.maxFileAge`` is set, e.g. to ``30d``.
    """
    return {
        "recursiveFileLookup": "true",
        "maxFileAge": spark.conf.get(MAX_FILE_AGE_SETTING, "36500d"),
    }


class Location:
    """A path on a local disk, HDFS or an object store, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, excluding hidden and Spark marker files."""
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the last name in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Intended for small files only."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read this file as bytes. Intended for small files only."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists.

        Only one concurrent writer succeeds: on a mounted disk the temporary file is hard-linked, and HDFS rejects
        a rename onto an existing file. Object stores that implement rename as a copy give no such guarantee.
        """
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(text.encode())
        if not self.absolute.startswith("file:"):
            temp_file.move_to(self)
            return
        try:
            os.link(
                temp_file.absolute.removeprefix("file:"),
                self.absolute.removeprefix("file:"),
            )
        finally:
            self._fs.delete(temp_file._path, False)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Never overwrites an existing target."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"could not move {self} to {target}")
            )


class TemporaryFolder(Location):
    """A randomly named folder, created on construction and deleted no later than application exit.

    Apart from its own temporary ``.draft`` files, these are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/stayledger-{purpose}-{uuid.uuid4().hex}"
        )
        if self.exists() or not self._fs.mkdirs(self._path):
            raise OSError(f"could not create a new folder {self}")
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this folder and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
