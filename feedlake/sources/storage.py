"""Shared storage utilities: work directories, reliable checkpoints and file operations that Spark has no API for."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from feedlake.session import session_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PLANNING_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that the result survives executor loss.

    Checkpointing truncates the lineage, so upstream shuffle files are cleaned up immediately to free disk space.
    """
    get_checkpoint_dir(rows.sparkSession)
    # A DataFrame captures this setting on creation, so it need not stay set during execution.
    with _PLANNING_LOCK, session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows = rows.select("*")
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet so that actions scan only the data they need. Delete the files on exit."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary() as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def _path(self, name: str) -> JavaObject:
        return self._hadoop.Path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._path(name))

    def file_count(self, name: str) -> int:
        """Count the files in a subdirectory recursively, returning 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path(name)).getFileCount()
            if self.has(name)
            else 0
        )

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a unique temporary subdirectory and delete it on exit."""
        path = self._path(f"temporary-{uuid.uuid4().hex}")
        try:
            yield path.toString()
        finally:
            self._files.delete(path, True)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self._path(new_name).toString())
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not create {self._path(new_name).toString()}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
