"""Hadoop file system utilities and scratch space shared across the cluster.

File operations here handle only paths, sizes and markers. Spark tasks read and write all row data.
"""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

_MAX_IO_THREADS = 8
_SHIP_LIBRARY_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


class StorageDirectory:
    """A directory on shared storage. Names are relative to it, and storage errors propagate."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(root))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def files(self, pattern: str) -> dict[str, int]:
        """Return the relative path and size in bytes of each file matching a glob."""
        prefix_length = len(self.root) + 1
        matches = self._files.globStatus(self._locate(pattern)) or []
        return {
            f.getPath().toString()[prefix_length:]: f.getLen()
            for f in matches
            if f.isFile()
        }

    def modified_at(self, name: str) -> datetime:
        """Return a file's modification time as a naive UTC datetime."""
        status = self._files.getFileStatus(self._locate(name))
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_only(self, *patterns: str) -> None:
        """Raise unless every entry in the directory matches ``patterns`` or is Spark metadata.

        This guards against overwriting unrelated data when an output path is mistyped.
        """
        allowed_patterns = (*patterns, "_SUCCESS", "_temporary", ".*.crc")
        for entry in self._files.globStatus(self._locate("*")) or []:
            name = entry.getPath().getName()
            if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns):
                raise FileExistsError(
                    f"{self.path(name)} is not from an earlier run of this job"
                )
        if self._files.isFile(self._hadoop_path(self.root)):
            raise FileExistsError(f"{self.root} is a file")

    def write_text(self, name: str, text: str = "") -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move the file or directory at ``source`` to ``name``, which must not already exist."""
        target = self._locate(name)
        if self._files.exists(target):
            raise FileExistsError(self.path(name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {self.path(name)}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def parallel_map(func: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool, so I/O-bound storage calls run concurrently."""
    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        return list(pool.map(func, items))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` to a scratch table, partitioned by any ``partition_cols``, and read it back.

    The table survives executor loss and gives Spark size statistics for choosing a join strategy.
    It is written to a unique path and deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.partitionBy(*partition_cols).parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}-modules.zip"
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(f"/{zip_name}") for path in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = StorageDirectory(spark, new_scratch_path(spark, "library"))
        scratch_dir.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(scratch_dir.path(zip_name))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitparade-"))
    return sc.getCheckpointDir()
