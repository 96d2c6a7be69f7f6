"""Shared scratch space and file system operations not covered by Spark's readers and writers.

Paths can be on any Hadoop-compatible file system.
"""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platewise.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the cluster's shared scratch space."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space so that it is computed once and survives executor loss.

    Writing Parquet gives the optimizer accurate size statistics for later joins. `DataFrame.checkpoint`
    would propagate an estimate, which compounds across iterative joins until query planning stalls.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small text files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._entry(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._entry(""))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not create {self.path}/{name}")
