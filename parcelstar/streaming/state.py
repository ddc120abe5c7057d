"""State kept between micro-batches: KPI sums and the latest state per order."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from parcelstar.functions.measures import KPI_COLUMNS, kpis_from_sums
from parcelstar.operators.staging import ORDER_STATE_COLUMNS
from parcelstar.schemas import RAW_ORDERS
from parcelstar.sources.logs import MAIN_WRITER, LandedLog
from parcelstar.sources.tables import TableStore

# Rows of the order-state changelog: one order's latest state as of a trigger,
# with the storage id of the event it came from.
ORDER_CHANGES = StructType(
    [StructField("order_id", StringType(), False),
     StructField("latest_event_ts", TimestampNTZType(), True)]
    + [RAW_ORDERS[c] for c in ORDER_STATE_COLUMNS]
    + [StructField("_raw_order_id", LongType(), True)]
)


def kpis_from_sum_table(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """KPI columns from a stored table of :func:`kpi_sums` partial sums."""
    k = kpis_from_sums()
    return sums.select(*group_cols, *[k[c].alias(c) for c in KPI_COLUMNS])


def latest_per_order(valid_events: DataFrame) -> DataFrame:
    """One row per order from a set of events: the latest by time, then by storage id.

    ``_rank`` holds the winning event's ``(event_ts_utc, raw_order_id)`` so a
    later merge can compare states from different batches.
    """
    rank = F.struct(F.col("event_ts_utc"), F.col("raw_order_id"))
    best = F.max_by(F.struct(*[F.col(c) for c in ORDER_STATE_COLUMNS]), rank)
    return valid_events.groupBy("order_id").agg(F.max(rank).alias("_rank"), best.alias("_s")).select(
        "order_id", F.col("_rank.event_ts_utc").alias("latest_event_ts"),
        *[F.col("_s." + c).alias(c) for c in ORDER_STATE_COLUMNS],
        F.col("_rank.raw_order_id").alias("_raw_order_id"),
    )


def current_order_state(changes: DataFrame) -> DataFrame:
    """The latest state per order from a changelog of :func:`latest_per_order` rows.

    A later change of the same order wins by event time, then storage id, so
    the result does not depend on the order in which changes were written.
    The reduction is an ordinary aggregate, combined map-side.
    """
    events = changes.select(
        "order_id", F.col("latest_event_ts").alias("event_ts_utc"),
        F.col("_raw_order_id").alias("raw_order_id"), *ORDER_STATE_COLUMNS)
    return latest_per_order(events)


def _held(snapshot: DataFrame) -> dict[str, int]:
    """The last batch of each writer that a stored snapshot holds; a plain number is that of the main writer."""
    row = snapshot.select("_upto").first()
    upto = row[0] if row else {}
    return upto if isinstance(upto, dict) else {MAIN_WRITER: upto}


def compact_order_state(changes: LandedLog, store: TableStore, table: str = "stg_orders") -> DataFrame:
    """Fold the changelog into a stored snapshot of the latest state per order.

    The snapshot remembers the last batch of each writer that it holds
    (``_upto``), so each compaction reads the previous snapshot plus only the
    newer batches, and running it twice changes nothing. Returns the stored
    snapshot.
    """
    upto = changes.last_batches()
    previous = store.read(table) if store.exists(table) else None
    after = {} if previous is None else _held(previous)
    if previous is not None and all(n <= after.get(writer, -1) for writer, n in upto.items()):
        return previous
    rows = changes.read_batches(after=after, upto=upto)
    if previous is not None:
        rows = previous.drop("_upto").unionByName(rows)
    held = F.from_json(F.lit(json.dumps(after | upto)), "map<string,bigint>")
    return store.write(current_order_state(rows).withColumn("_upto", held), table)


def order_state(changes: LandedLog, store: TableStore, table: str = "stg_orders") -> DataFrame:
    """The latest state per order: the stored snapshot plus changes newer than it."""
    if not store.exists(table):
        return current_order_state(changes.read_batches())
    snapshot = store.read(table)
    return current_order_state(snapshot.drop("_upto").unionByName(changes.read_batches(after=_held(snapshot))))
