"""Append-only event logs: existing files plus batches this warehouse appended.

History is never copied: the log reads its base files where they lie and
adds one folder per landed batch. A batch is known by its writer and its
number, so a stream that counts from 0 never stands in for batches that
others landed. Each log object writes a batch as its own attempt
(``batch=<n>/attempt=<writer>-<run>``) and readers take the latest committed
attempt of every batch, so replaying a batch (after a restart) replaces its
rows in what is read without deleting what an earlier run wrote, and the
batch being replayed is left out of the history it is checked against.

A log may lay its batches out by a derived column (the event month for
deliveries). A join on that column then lets Spark prune the folders a
lookup cannot match (dynamic partition pruning), so checking a batch of
keys against years of history reads only the months the batch touches.

Continuous landing leaves many small files. :meth:`LandedLog.merge_files` puts
them into few large ones, beside the log, and then commits a list that says
what these hold. Readers follow the latest list, so they find each row once at
any moment. The small files stay for those that still read them.
"""

from __future__ import annotations

import copy
import hashlib
import math
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from parcelstar.sources.tables import TableStore, committed_markers, stored_bytes

_BATCH = re.compile(r"/batch=(\d+)/attempt=([^/-]+)(?:-[^/]+)?$")
MAIN_WRITER = "main"
#: What merged files hold: a ``folder`` of them, a ``base`` path they replace, or a ``writer`` with its last batch in them.
MERGE_LIST = StructType([StructField("kind", StringType()), StructField("name", StringType()), StructField("last", LongType())])


@dataclass(frozen=True)
class Merged:
    """What a log's merged files hold."""

    folders: tuple[str, ...] = ()
    base: tuple[str, ...] = ()
    last: dict[str, int] = field(default_factory=dict)


class LandedLog:
    """A log stored as base Parquet paths plus ``<root>/batch=<n>`` folders.

    ``layout`` is an optional ``(name, expression, type)``: batches are
    written partitioned by that derived column.
    """

    def __init__(self, spark: SparkSession, schema: StructType, base_paths: list[str], root: str,
                 layout: tuple[str, Column, DataType] | None = None, history: str | None = None):
        """``history``, when given, replaces ``base_paths``: a folder of the base rows already
        laid out by the layout column (see :func:`relayout_history`)."""
        self.spark = spark
        self.schema = schema
        self.base_paths = list(base_paths) if history is None else []
        self.root = root.rstrip("/")
        self.layout = layout
        self.history = history
        self.id_col = schema.fieldNames()[0]
        self.writer = MAIN_WRITER
        self.attempt = f"{self.writer}-{uuid.uuid4().hex[:12]}"
        self._base_max: dict[tuple[str, ...], int] = {}
        self._batch_max: dict[str, int] = {}
        self._lists = TableStore(spark, f"{self.root}_merged")
        self._merged_as: tuple[str | None, Merged] = (None, Merged())

    def written_by(self, name: str) -> LandedLog:
        """This log for another writer, such as a stream named by its checkpoint folder.

        The writer numbers its batches on its own and replaces only its own.
        """
        other = copy.copy(self)
        other.writer = hashlib.sha256(name.encode()).hexdigest()[:12]
        other.attempt = f"{other.writer}-{uuid.uuid4().hex[:12]}"
        other._batch_max = {}
        return other

    # -------------------------------------------------------------- reading

    def _scan_batches(self, paths: list[str], with_layout: bool) -> DataFrame:
        # Batch folders are partitions of one table under ``root``: the batch number, and the
        # layout column inside each batch, are read from folder names.
        fields = self.schema.fields + [StructField("batch", LongType(), True),
                                       StructField("attempt", StringType(), True)]
        keep = self.schema.fieldNames()
        if self.layout is not None:
            name, _, dtype = self.layout
            fields = fields + [StructField(name, dtype, True)]
            if with_layout:
                keep = keep + [name]
        df = self.spark.read.schema(StructType(fields)).option("basePath", self.root).parquet(*paths)
        return df.select(*keep)

    def merged(self) -> Merged:
        """What the latest committed list of merged files says."""
        path = self._lists.current_path("list")
        if path != self._merged_as[0]:
            rows = self._lists.spark.read.schema(MERGE_LIST).parquet(path).collect()
            named = lambda kind: tuple(r["name"] for r in rows if r["kind"] == kind)
            self._merged_as = path, Merged(named("folder"), named("base"), {r["name"]: r["last"] for r in rows if r["kind"] == "writer"})
        return self._merged_as[1]

    def _plain_paths(self) -> tuple[str, ...]:
        """Base paths that aren't merged, and merged files."""
        merged = self.merged()
        return (*(p for p in self.base_paths if p not in merged.base), *merged.folders)

    def _scan_plain(self, paths: tuple[str, ...], with_layout: bool) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*paths)
        if with_layout and self.layout is not None:
            name, expr, _ = self.layout
            df = df.withColumn(name, expr)
        return df

    def _scan_base(self, with_layout: bool) -> list[DataFrame]:
        """The rows that aren't in batches of their own."""
        parts, paths = [], self._plain_paths()
        if self.history is not None and self.layout is not None:
            # Laid-out history: the layout column comes from folder names, so joins prune it.
            name, _, dtype = self.layout
            stored = StructType(self.schema.fields + [StructField(name, dtype, True)])
            df = self.spark.read.schema(stored).parquet(self.history)
            parts.append(df if with_layout else df.select(*self.schema.fieldNames()))
        return [*parts, self._scan_plain(paths, with_layout)] if paths else parts

    def _empty(self, with_layout: bool) -> DataFrame:
        fields = list(self.schema.fields)
        if with_layout and self.layout is not None:
            fields.append(StructField(self.layout[0], self.layout[2], True))
        return self.spark.createDataFrame([], StructType(fields))

    def read(self, exclude_batch: int | None = None, with_layout: bool = False) -> DataFrame:
        """Base history plus every committed batch except this writer's ``exclude_batch``.

        With ``with_layout`` the layout column is included: read from folder
        names for batches (so joins on it prune folders), computed for the
        base files.
        """
        batch_paths = [p for b, p in sorted(self._unmerged().items()) if b != (self.writer, exclude_batch)]
        parts = self._scan_base(with_layout)
        if batch_paths:
            parts.append(self._scan_batches(batch_paths, with_layout))
        if not parts:
            return self._empty(with_layout)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_batches(self, exclude_batch: int | None = None, after: dict[str, int] | None = None,
                     upto: dict[str, int] | None = None) -> DataFrame:
        """Only the rows this log appended, without the base history.

        ``after`` and ``upto`` restrict it to batches ``after < batch <= upto`` of each writer, as
        given by :meth:`last_batches`; a writer that ``after`` lacks is read from its start.
        """
        paths = [p for b, p in sorted(self._committed().items())
                 if b != (self.writer, exclude_batch) and b[1] > (after or {}).get(b[0], -1)
                 and (upto is None or b[1] <= upto.get(b[0], -1))]
        return self._scan_batches(paths, False) if paths else self._empty(False)

    # ------------------------------------------------------------ ids, batches

    def _max_of(self, df: DataFrame) -> int:
        v = df.agg(F.max(self.id_col)).first()[0]
        return 0 if v is None else int(v)

    def max_id(self, exclude_batch: int | None = None) -> int:
        """Largest storage id (first column) in the log, leaving out one batch.

        The base history is scanned once per log object and each batch once,
        the first time it is needed, so landing a batch never rescans the
        whole history to find where its ids start.
        """
        paths = self._plain_paths()
        if paths not in self._base_max:
            self._base_max = {paths: max(map(self._max_of, self._scan_base(False)), default=0)}
        committed = self._unmerged()
        new = [p for p in committed.values() if p not in self._batch_max]
        if new:  # one job, however many batches there are
            folder = F.regexp_extract(F.input_file_name(), r"/(batch=\d+/attempt=[^/]+)/", 1)
            found = {r["f"]: r["top"] for r in self._scan_batches(new, False).groupBy(folder.alias("f"))
                     .agg(F.max(self.id_col).alias("top")).collect()}
            self._batch_max |= {p: int(found.get("/".join(p.split("/")[-2:])) or 0) for p in new}
        return max([self._base_max[paths], *(self._batch_max[p] for b, p in committed.items() if b != (self.writer, exclude_batch))])

    def _committed(self) -> dict[tuple[str, int], str]:
        """Each committed batch and the folder of its latest committed attempt (one glob call)."""
        latest: dict[tuple[str, int], tuple[int, str]] = {}
        for path, when in committed_markers(self.spark, f"{self.root}/batch=*/attempt=*"):
            m = _BATCH.search(path)
            if m:
                b = (m.group(2), int(m.group(1)))
                if b not in latest or (when, path) > latest[b]:
                    latest[b] = (when, path)
        return {b: path for b, (_, path) in latest.items()}

    def _unmerged(self) -> dict[tuple[str, int], str]:
        """The committed batches that no merged file holds."""
        last = self.merged().last
        return {b: path for b, path in self._committed().items() if b[1] > last.get(b[0], -1)}

    def batches(self) -> list[int]:
        """Numbers of the batches that this writer landed."""
        return sorted(n for writer, n in self._committed() if writer == self.writer)

    def last_batches(self) -> dict[str, int]:
        """The number of the last batch of every writer."""
        return {writer: n for writer, n in sorted(self._committed())}

    def batch_path(self, batch: int) -> str:
        """The folder read for ``batch``: its latest committed attempt."""
        return self._committed()[self.writer, batch]

    def next_batch(self) -> int:
        done = self.batches()
        return (done[-1] + 1) if done else 0

    # -------------------------------------------------------------- writing

    def write_batch(self, df: DataFrame, batch: int) -> DataFrame:
        """Store ``df`` as this log object's attempt at batch ``batch`` and return the stored rows.

        Once committed it is the attempt readers see. Only this object's own
        attempt folder is ever overwritten (when it writes the same batch
        twice); attempts of earlier runs stay where they are.
        """
        path = f"{self.root}/batch={batch}/attempt={self.attempt}"
        self._batch_max = {k: v for k, v in self._batch_max.items() if not k.endswith(f"/batch={batch}/attempt={self.attempt}")}
        rows = df.select(*self.schema.fieldNames())
        if self.layout is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            name, expr, _ = self.layout
            # Range-partitioned on (value, id): each task holds few values, so few files per
            # value, while a value holding most of the batch still spreads over many tasks.
            (rows.withColumn(name, expr).repartitionByRange(F.col(name), F.col(self.id_col))
             .write.mode("overwrite").partitionBy(name).parquet(path))
        return self._scan_batches([path], False)

    # -------------------------------------------------------------- merging

    def files(self) -> int:
        """The number of files that hold the log."""
        return len(self.read().inputFiles())

    def merge_files(self, file_bytes: int = 128 << 20) -> bool:
        """Put the log's small files together into files of about ``file_bytes``; whether there was anything to do.

        All batches committed so far are merged, and with them the base paths and earlier merged files that aren't
        larger than what is merged already. Larger ones stay as they are, so a long history isn't written
        again for a few new batches, and a row is written anew only as often as the log doubles. A batch that
        is run again later stays merged as it was. Rows are ordered as the log is laid out, so a reader of a few
        months finds them by the statistics of the files.
        """
        merged, paths, batches = self.merged(), self._plain_paths(), self._unmerged()
        last = dict(merged.last)
        for writer, n in sorted(batches):
            if n == last.get(writer, -1) + 1:  # not beyond a batch that isn't committed yet
                last[writer] = n
        taken = [path for (writer, n), path in sorted(batches.items()) if n <= last.get(writer, -1)]
        size, small = sum(stored_bytes(self.spark, p) for p in taken), []
        for bytes_, path in sorted((stored_bytes(self.spark, p), p) for p in paths):
            if bytes_ <= max(size, file_bytes):
                small.append(path)
                size += bytes_
        parts = ([self._scan_plain(tuple(small), False)] if small else []) + ([self._scan_batches(taken, False)] if taken else [])
        files = math.ceil(size / file_bytes)
        if sum(len(part.inputFiles()) for part in parts) <= files:
            return False
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        order = [F.col(self.id_col)] if self.layout is None else [self.layout[1], F.col(self.id_col)]
        folder = f"{self._lists.root}/files-{uuid.uuid4().hex[:12]}"
        rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
        listed = [("folder", p, None) for p in merged.folders if p not in small] + [("folder", folder, None)]
        listed += [("base", p, None) for p in (*merged.base, *(p for p in small if p in self.base_paths))]
        listed += [("writer", w, n) for w, n in last.items()]
        self._lists.write(self.spark.createDataFrame(listed, MERGE_LIST).coalesce(1), "list")
        return True


def relayout_history(log: LandedLog, target: str) -> LandedLog:
    """Copy a log's base files, once, into folders by its layout column; return a log reading them.

    The given history is usually one large unpartitioned set of files, which
    a key check must read in full. Laid out like the landed batches, it is
    pruned by the same join, so landing a batch reads only the history
    folders its events can match. ``target`` must not exist yet.
    """
    if log.layout is None:
        raise ValueError("the log has no layout to arrange its history by")
    if log.merged().base:
        raise ValueError("the log's history is merged with its batches already")
    name, _, _ = log.layout
    rows = log._scan_plain(tuple(log.base_paths), True)
    # Range-partitioned on (value, id), as for landed batches: a hot month spreads over tasks.
    (rows.repartitionByRange(F.col(name), F.col(log.id_col))
     .write.mode("errorifexists").partitionBy(name).parquet(target))
    return LandedLog(log.spark, log.schema, [], log.root, log.layout, history=target)
