"""Directory helpers for Hadoop-compatible file systems, including the shared checkpoint and scratch directory."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """The names directly inside the folder, sorted; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def is_complete(self) -> bool:
        """Return whether the ``_SUCCESS`` marker exists, meaning the job that wrote this directory committed."""
        return self._fs.exists(self._path.suffix(f"/{SUCCESS_MARKER}"))

    def mark_complete(self) -> None:
        self._fs.create(self._path.suffix(f"/{SUCCESS_MARKER}")).close()

    def publish_as(self, destination: Folder) -> None:
        """Rename this staging directory to ``destination``, which must not already exist."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._fs.mkdirs(destination._path.getParent())
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not rename {self.path} to {destination.path}")


class ManagedFolder(Folder):
    """A directory with a unique generated name, which makes it the only kind the library ever deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def mark_incomplete(self) -> None:
        self._fs.delete(self._path.suffix(f"/{SUCCESS_MARKER}"), False)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark's readers treat paths as globs; its writers do not."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which every executor can read.

    The directory is located under ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[Folder]:
    """Yield a scratch directory under ``parent`` (default: the checkpoint directory) and delete it on exit."""
    folder = ManagedFolder(Folder(spark, parent or get_checkpoint_root(spark)), purpose)
    try:
        yield folder
    finally:
        folder.remove()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="homeward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
