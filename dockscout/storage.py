"""Helpers for intermediate results and small files on storage shared by all executors."""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from dockscout.settings import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet options for megabyte-sized rows. A reader buffers a whole page and row group, by default 100 rows or more.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can read and write."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dockscout-")
        if (
            f"{posixpath.normpath(urlparse(checkpoint_dir).path)}/"
            not in (sc.getCheckpointDir() or "") + "/"
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that reuse is cheap and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, prefix: str = "table", **options: int
) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that readers benefit from column pruning.

    A checkpoint keeps the optimizer's size estimate. Joins multiply these estimates, so after a dozen loop iterations
    they have millions of digits and query planning stalls. A Parquet table reports its actual size.
    """
    return _write_and_read(rows, make_scratch_path(rows.sparkSession, prefix), options)


def _write_and_read(rows: DataFrame, path: str, options: dict[str, int]) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationStore:
    """Stores the intermediate tables of an iterative algorithm and deletes them once they are no longer needed."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._made: list[str] = []

    def __enter__(self) -> IterationStore:
        return self

    def __exit__(self, *_) -> None:
        self._discard(keep=0)

    def new_folder(self) -> str:
        """Return a new path, tracked for cleanup, for a table that the caller writes."""
        self._made.append(f"pass-{uuid.uuid4().hex}")
        return f"{self._shared.path}/{self._made[-1]}"

    def store(self, rows: DataFrame, **options: int) -> DataFrame:
        """Store a table and keep all earlier ones."""
        return _write_and_read(rows, self.new_folder(), options)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Store a table and delete all earlier ones."""
        stored = self.store(rows)
        self._discard(keep=1)
        return stored

    def _discard(self, keep: int) -> None:
        while len(self._made) > keep:
            self._shared.discard_own(self._made.pop(0))


class Folder:
    """A folder on any Hadoop-compatible file system, used for marker files, manifests and renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._files = self._child(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    @property
    def full_path(self) -> str:
        """The fully qualified path, such as ``hdfs://host/maps``."""
        return self._files.makeQualified(
            self._jvm.org.apache.hadoop.fs.Path(self.path)
        ).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern)) or []
        )

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, sorted by name, using a single listing."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def discard_own(self, name: str) -> None:
        """Recursively delete a subfolder. Use only for subfolders that this run created under a generated name."""
        self._files.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")
