"""File operations for jobs, on any Hadoop-compatible file system that Spark can access."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_PUBLISHED_SUFFIX = "/text"


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of this directory's direct children, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether this file's contents, decompressed according to its extension, start with ``prefix``."""
        # Spark recognizes more file extensions than Hadoop, and reads Zstandard without Hadoop's native library.
        codec_streams = getattr(self._jvm, "org.apache.spark.io.HadoopCodecStreams")
        with closing(
            codec_streams.createInputStream(self._files.getConf(), self._path)
        ) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def publish(self, text: str) -> bool:
        """Make this a folder that holds ``text``, whole or not at all. False if another writer was first.

        A finished folder is renamed to here. If one is here already, the rename fails or nests the newcomer
        inside it, and on any file system with atomic renames the first text stays.
        """
        temp_path = self._path.suffix(f"-draft-{uuid.uuid4().hex}")
        with closing(
            self._files.create(temp_path.suffix(_PUBLISHED_SUFFIX), False)
        ) as stream:
            stream.write(text.encode())
        self._files.rename(temp_path, self._path)
        return self.published_text() == text

    def published_text(self) -> str:
        with closing(self._files.open(self._path.suffix(_PUBLISHED_SUFFIX))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits. Raise ``FileExistsError`` if it exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only for scratch directories created by this application."""
        self._files.delete(self._path, True)


def validate_output_paths(spark: SparkSession, *output_paths: str) -> None:
    """Fail fast if an output path already exists or is specified more than once."""
    if len({path.rstrip("/") for path in output_paths}) < len(output_paths):
        raise ValueError(f"output folders must differ: {', '.join(output_paths)}")
    for path in output_paths:
        if Location(spark, path).exists():
            raise FileExistsError(f"output folder already exists: {path}")
