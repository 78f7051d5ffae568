"""Helpers for shared storage and scratch directories, built on the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_last_glob_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last ``glob`` match without fetching the other matches from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def put_in_place(spark: SparkSession, draft: str, path: str, modified_ms: int) -> None:
    """Set the modification time of the staged file ``draft`` and rename it to its final path."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, draft
    ), _get_filesystem_and_path(spark, path)
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    fs.setTimes(source, modified_ms, -1)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not create {path}")


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small metadata file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedPath:
    """A file or directory created by this process. The process may only delete paths it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def write_note(self, text: str) -> None:
        """Atomically write a small text file to this path."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        temp_path = self._location.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._location):
            raise OSError(f"could not create {self.path}")

    def make_folder_until_exit(self) -> None:
        """Create a directory at this path that is deleted when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self, *path_parts: str) -> None:
        """Recursively delete this path, or only the subpath given by ``path_parts``."""
        self._file_system.delete(
            self._location.suffix("".join(f"/{name}" for name in path_parts)), True
        )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topupflow-"))
    return sc.getCheckpointDir()


def _create_scratch_path(spark: SparkSession, purpose: str) -> ManagedPath:
    scratch_dir = ManagedPath(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder_until_exit()
    return scratch_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared checkpoint directory. It is deleted when the application exits."""
    return _create_scratch_path(spark, purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory and delete it when the context exits."""
    scratch_dir = _create_scratch_path(spark, purpose)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()
