"""A live list of deliveries past their promised time that haven't been dropped.

Time passes by the events that come in: the clock is the latest event time
read so far. The stream keeps what is known of each delivery. Every batch
updates a stored table of open deliveries, those with a promise and without a
drop, and the clock. A delivery becomes overdue when the clock passes its
promise, without an event of its own, so the list is read off from both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelstar.functions.measures import whole_minutes
from parcelstar.operators.deliveries import latest_known
from parcelstar.operators.staging import valid_only
from parcelstar.schemas import RAW_DELIVERIES
from parcelstar.sources.tables import TableStore
from parcelstar.streaming.jobs import file_stream, start_query

OPEN, CLOCK = "open_deliveries", "event_clock"


def delivery_state(events: DataFrame) -> DataFrame:
    """What valid events say of each delivery, and the time of its latest event."""
    dropped = F.max((F.col("event_type") == "drop") | F.col("actual_drop_utc").isNotNull())
    return events.groupBy("delivery_id").agg(*latest_known(["order_id", "hub_id", "courier_id", "promised_drop_utc"]),
                                             dropped.alias("dropped"), F.max("event_ts_utc").alias("last_event_utc"))


def stream_open_deliveries(spark: SparkSession, raw_path: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep open deliveries and the clock current in ``store``.

    A late event can change a delivery at any time, so the state of all deliveries is kept, in the state store: give
    long-running streams its RocksDB provider. A batch that runs again after a stop leaves the same tables.
    """

    def update(batch: DataFrame, epoch: int) -> None:
        changed = store.write(batch, "changed_deliveries")
        latest = changed.agg(F.max("last_event_utc").alias("now"))
        if store.exists(CLOCK):
            latest = latest.unionByName(store.read(CLOCK)).agg(F.max("now").alias("now"))
        store.write(latest, CLOCK)
        still = changed.where(~F.col("dropped") & F.col("promised_drop_utc").isNotNull()).drop("dropped", "last_event_utc")
        if store.exists(OPEN):
            still = store.read(OPEN).join(changed.select("delivery_id"), "delivery_id", "left_anti").unionByName(still)
        store.write(still, OPEN)

    events = valid_only(file_stream(spark, raw_path, RAW_DELIVERIES, max_files_per_trigger))
    return start_query(delivery_state(events).writeStream.outputMode("update").foreachBatch(update), checkpoint, available_now, interval)


def overdue_deliveries(store: TableStore) -> DataFrame:
    """The list as of the last batch, with whole minutes since the promise."""
    clock = F.broadcast(store.read(CLOCK))  # one row
    late = store.read(OPEN).join(clock, F.col("promised_drop_utc") < F.col("now"))
    return late.select("delivery_id", "order_id", "hub_id", "courier_id", "promised_drop_utc",
                       whole_minutes(F.col("promised_drop_utc"), F.col("now")).alias("minutes_overdue"))
