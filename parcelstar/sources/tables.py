"""Reading and writing warehouse tables as Parquet.

A :class:`TableStore` keeps each table in its own folder of numbered
versions (``<root>/<table>/v000001``). Overwriting writes a new version and
only then makes it current, so a job may rebuild a table from its own
previous contents (dimensions, calendar, settings) without overwriting the
files it is reading, and a failed write leaves the old version current.
Appends add files to the current version.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelstar.schemas import INPUT_SCHEMAS

WRITE_MODES = ("overwrite", "append", "ignore")
_VERSION = re.compile(r"^v(\d{6})$")


def read_input(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    schema = schema or INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder."""
    fs, hpath = _hadoop_fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def matching_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the entries matching ``pattern`` (committed or not), in one glob call."""
    fs, hpath = _hadoop_fs(spark, pattern)
    found = fs.globStatus(hpath)
    return [] if found is None else [s.getPath().getName() for s in found]


def committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` that hold a ``_SUCCESS`` marker.

    One glob call, however many folders there are, so a log with thousands
    of batches or a table with thousands of versions lists in one round trip.
    """
    fs, hpath = _hadoop_fs(spark, f"{pattern}/_SUCCESS")
    found = fs.globStatus(hpath)
    return [] if found is None else [s.getPath().getParent().getName() for s in found]


def committed_markers(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """``(folder path, commit time in ms)`` of every folder matching ``pattern`` with a ``_SUCCESS``."""
    fs, hpath = _hadoop_fs(spark, f"{pattern}/_SUCCESS")
    found = fs.globStatus(hpath)
    return [] if found is None else [(s.getPath().getParent().toString(), int(s.getModificationTime()))
                                     for s in found]


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None):
        """``keep_versions``: after each overwrite, remove versions this store object wrote
        earlier in this run beyond the newest ``keep_versions`` (never versions it did not
        write). ``None`` keeps everything."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_versions = keep_versions
        self._written: dict[str, list[str]] = {}

    def _versions(self, name: str) -> list[int]:
        found = []
        for d in committed_dirs(self.spark, f"{self.root}/{name}/v*"):
            m = _VERSION.match(d)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has not been written under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: Iterable[str] = ()) -> DataFrame:
        """Store ``df`` as table ``name`` and return a scan of the stored table.

        ``overwrite`` makes a new version current; ``append`` adds rows to the
        current version (creating it when missing); ``ignore`` keeps an
        existing table untouched.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        current = self.current_path(name)
        if mode == "ignore" and current is not None:
            return self.read(name)
        if mode == "append" and current is not None:
            target, save_mode = current, "append"
        else:
            # Number past every version folder, committed or not: a write that died midway
            # leaves a folder without _SUCCESS, which a retry skips instead of tripping on.
            taken = [int(m.group(1)) for d in matching_dirs(self.spark, f"{self.root}/{name}/v*")
                     if (m := _VERSION.match(d))]
            nxt = max(taken, default=0) + 1
            target, save_mode = f"{self.root}/{name}/v{nxt:06d}", "errorifexists"
        writer = df.write.mode(save_mode)
        partition_by = list(partition_by)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if save_mode == "errorifexists":
            self._retire_old_versions(name, target)
        return self.spark.read.schema(df.schema).parquet(target)

    def _retire_old_versions(self, name: str, newest: str) -> None:
        written = self._written.setdefault(name, [])
        written.append(newest)
        if self.keep_versions is None:
            return
        while len(written) > self.keep_versions:
            old = written.pop(0)
            fs, hpath = _hadoop_fs(self.spark, old)
            fs.delete(hpath, True)
