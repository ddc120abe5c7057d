"""A stored table of which single days are replaced, all at once, while the others stay as they are.

Every write puts its days into a folder of its own, one sub-folder a day. A
small list, stored as a versioned table, names the folder that holds each day.
Days change when a new list is committed: readers see all changes of a write or
none, and a write that stops halfway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from parcelstar.sources.tables import TableStore

DAY_LIST = StructType([StructField("day", IntegerType()), StructField("folder", StringType())])
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DayTable:
    """A table laid out by an integer column ``day_col`` such as ``date_key``; rows without a day are one group."""

    def __init__(self, store: TableStore, name: str, schema: StructType, day_col: str = "date_key"):
        self.store, self.name, self.schema, self.day_col = store, name, schema, day_col
        self.root = f"{store.root}/{name}"

    def _list(self) -> dict[int | None, str]:
        """The folder of each day: as many entries as the table has days."""
        name = f"{self.name}_days"
        return {r["day"]: r["folder"] for r in self.store.read(name, DAY_LIST).collect()} if self.store.exists(name) else {}

    def _scan(self, folders: dict[int | None, str]) -> DataFrame:
        if not folders:
            return self.store.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/write={folder}/{self.day_col}={_NO_DAY if day is None else day}" for day, folder in folders.items()]
        stored = StructType([*self.schema, StructField("write", StringType())])
        return self.store.spark.read.schema(stored).option("basePath", self.root).parquet(*paths).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """All days; a filter on ``day_col`` reads only the folders of the days it names."""
        return self._scan(self._list())

    def read_days(self, days: list[int | None]) -> DataFrame:
        """The rows of some days, without a look at the others."""
        return self._scan({day: folder for day, folder in self._list().items() if day in days})

    def replace_days(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the days that they belong to."""
        folder = uuid.uuid4().hex[:12]
        path = f"{self.root}/write={folder}"
        # Dealt out by day and row, so a day with most of the rows spreads over many tasks.
        dealt = rows.select(*self.schema.fieldNames()).repartitionByRange(self.day_col, self.schema.fieldNames()[0])
        dealt.write.partitionBy(self.day_col).parquet(path)
        written = self.store.spark.read.schema(self.schema).parquet(path).select(self.day_col).distinct()
        days = self._list() | {r[0]: folder for r in written.collect()}
        listed = self.store.spark.createDataFrame(list(days.items()), DAY_LIST)
        self.store.write(listed.coalesce(1), f"{self.name}_days")
