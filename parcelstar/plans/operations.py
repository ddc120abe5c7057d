"""Ready-to-run jobs that follow deliveries and orders, and keep the stored tables in shape.

As in :mod:`parcelstar.plans.reports`, each takes a Spark session and the folder of input tables and
returns a DataFrame. DuckDB statements of the expected results stand at the end.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators import deliveries, id_variants, kpis, payloads
from parcelstar.operators.metrics import with_measures
from parcelstar.operators.staging import valid_only
from parcelstar.plans.landing import delivery_log, order_log, quarantine_log
from parcelstar.plans.refresh import refresh_changed_days
from parcelstar.plans.reports import KPI_SQL_COLUMNS, sources
from parcelstar.plans.warehouse import load_star
from parcelstar.session import load_time, new_run_dir
from parcelstar.sources.tables import TableStore, read_input
from parcelstar.streaming.jobs import stream_deliveries, stream_orders
from parcelstar.streaming.overdue import overdue_deliveries, stream_open_deliveries

#: Events that arrived before this (IST) are in the star before it is refreshed.
LOADED_BEFORE = dt.datetime(2025, 1, 1)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


# ------------------------------------------------- deliveries and orders


def delivery_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery with its milestones and final state."""
    return deliveries.delivery_lifecycle(read_input(spark, data_dir, "raw_deliveries"))


def order_fulfilment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order, from placement to the door."""
    return deliveries.order_fulfilment(read_input(spark, data_dir, "raw_orders"), delivery_lifecycle_job(spark, data_dir))


def hub_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries in hand by hub and hour."""
    return deliveries.hub_backlog(read_input(spark, data_dir, "raw_deliveries"))


def kpi_by_distance_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs by length of the trip."""
    return kpis.kpi_by_distance_band(with_measures(valid_only(read_input(spark, data_dir, "raw_deliveries"))))


def stream_overdue_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery log until drained; the deliveries that are overdue then."""
    store = _store(spark, "stream-overdue")
    stream_open_deliveries(spark, f"{data_dir.rstrip('/')}/raw_deliveries.parquet", store, f"{store.root}/_checkpoint").awaitTermination()
    return overdue_deliveries(store)


# --------------------------------------------------------------- messages


def sku_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per product."""
    return payloads.sku_demand(read_input(spark, data_dir, "raw_orders"))


def payload_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often stored columns lack or contradict what the messages say; each such value is stored as ``payload_findings``."""
    store = _store(spark, "payload-audit")
    orders, sent = (payloads.compared(log, read_input(spark, data_dir, f"raw_{log}")) for log in payloads.AUDITED)
    every = orders.unionByName(sent)
    store.write(every.where("verdict is not null"), "payload_findings")
    return payloads.payload_audit(every)


# ---------------------------------------------------------------- upkeep


def refresh_changed_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star up to a point in time, then add what arrived since; how the days that gained facts moved."""
    src, store = sources(spark, data_dir), _store(spark, "refresh-days")
    arrived = F.col("ingest_ts_ist") >= F.lit(LOADED_BEFORE).cast("timestamp_ntz")
    refresh_changed_days(replace(src, raw_deliveries=src.raw_deliveries.where(~arrived)), store)
    return refresh_changed_days(replace(src, raw_deliveries=src.raw_deliveries.where(arrived)), store)


def compact_raw_logs_job(spark: SparkSession, data_dir: str, deliveries_in: int = 3) -> DataFrame:
    """Land both feeds from ``deliveries_in`` files each, merge the files of both logs, and let the streams go on.

    Returns for each log its rows, its span of event times, and its files before and after.
    """
    root, found = new_run_dir(spark, "merge-logs"), []
    streams = {"orders": (order_log, stream_orders, "order_feed"), "deliveries": (delivery_log, stream_deliveries, "delivery_feed")}
    for name, (open_log, stream, feed) in streams.items():
        incoming = f"{root}/incoming/{feed}"
        read_input(spark, data_dir, feed).repartitionByRange(deliveries_in, "batch_id").write.parquet(incoming)
        log = open_log(spark, [f"{data_dir.rstrip('/')}/raw_{name}.parquet"], root)

        def land() -> None:
            stream(spark, incoming, log, quarantine_log(spark, root, name), f"{root}/_checkpoints/{name}", max_files_per_trigger=1).awaitTermination()

        land()
        before = log.files()
        log.merge_files()
        land()
        span = log.read().agg(F.count("*"), F.min("event_ts_utc"), F.max("event_ts_utc")).first()
        found.append((name, *span, before, log.files()))
    return spark.createDataFrame(found, "log string, row_count bigint, first_event_utc timestamp_ntz, last_event_utc timestamp_ntz, "
                                        "files_before bigint, files_after bigint")


def merge_id_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give hubs and couriers that have several rows one key; how many facts moved from each row given up."""
    store = _store(spark, "merge-ids")
    return merge_id_variants(load_star(sources(spark, data_dir), store, load_time(), dimensions=("dim_hub", "dim_courier")), store)


def merge_id_variants(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Move facts to the keys to keep and store the star anew; the rows given up, with the facts each had."""
    fact, counts = tables["fact_delivery"], []
    for name in ("hub", "courier"):
        dim, key = tables[f"dim_{name}"], f"{name}_key"
        variants = store.write(id_variants.id_variants(dim, f"{name}_id", key), f"{name}_variants")
        moved = fact.join(variants, F.col(key) == F.col("old_key")).groupBy("old_key").agg(F.count("*").alias("n"))
        counts.append(store.write(variants.join(moved, "old_key", "left").select(
            F.lit(name).alias("dimension"), "old_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("facts_moved")), f"{name}_moves"))
        fact = id_variants.move_keys(fact, variants, key)
        store.write(id_variants.retire(dim, variants, key), f"dim_{name}")
    store.write(fact, "fact_delivery")
    return counts[0].unionByName(counts[1])


# ------------------------------------------------------------ expected results

_LAST = "last({0} ORDER BY event_ts_utc, raw_delivery_id) FILTER (WHERE {0} IS NOT NULL) AS {0}"

DELIVERY_LIFECYCLE_SQL = f"""
WITH states AS (
    SELECT delivery_id, {", ".join(_LAST.format(c) for c in deliveries.FINAL_COLUMNS)},
        min(event_ts_utc) FILTER (WHERE event_type = 'assign') AS assigned_utc,
        min(event_ts_utc) FILTER (WHERE event_type = 'pickup') AS picked_up_utc,
        count(*) FILTER (WHERE event_type = 'drop') AS drop_attempts
    FROM raw_deliveries WHERE is_valid = 1 GROUP BY delivery_id
)
SELECT delivery_id, order_id, courier_id, hub_id, status, assigned_utc, picked_up_utc, promised_drop_utc, actual_drop_utc, drop_attempts,
    date_sub('minute', promised_drop_utc, actual_drop_utc) AS delay_minutes,
    CASE WHEN actual_drop_utc <= promised_drop_utc THEN 1 ELSE 0 END AS is_on_time,
    coalesce(base_cost, 0) + coalesce(fuel_surcharge, 0) + coalesce(other_cost, 0) AS total_cost, currency
FROM states"""

ORDER_FULFILMENT_SQL = f"""
WITH lifecycle AS ({DELIVERY_LIFECYCLE_SQL}), placed AS (
    SELECT order_id, min(event_ts_utc) AS placed_utc,
        last(struct_pack(e := event_type, s := store_id, v := order_value, p := promised_eta_min) ORDER BY event_ts_utc, raw_order_id) AS l
    FROM raw_orders WHERE is_valid = 1 GROUP BY order_id
), sent AS (
    SELECT order_id, count(*) AS deliveries, sum(total_cost) AS cost, min(actual_drop_utc) FILTER (WHERE lower(status) = 'delivered') AS delivered_utc
    FROM lifecycle GROUP BY order_id
)
SELECT order_id, placed_utc, l.e AS last_event, l.s AS store_id, l.v AS order_value, l.p AS promised_eta_min, coalesce(deliveries, 0) AS deliveries,
    delivered_utc, date_sub('minute', placed_utc, delivered_utc) AS minutes_to_door,
    CASE WHEN delivered_utc <= placed_utc + to_minutes(l.p) THEN 1 ELSE 0 END AS eta_kept, coalesce(cost, 0) AS delivery_cost
FROM placed LEFT JOIN sent USING (order_id)"""

HUB_BACKLOG_SQL = f"""
WITH spans AS (
    SELECT delivery_id, {_LAST.format("hub_id")}, min(event_ts_utc) AS opens,
        coalesce(max(event_ts_utc) FILTER (WHERE event_type = 'drop'), max(event_ts_utc) FILTER (WHERE event_type = 'cost_posted')) AS closes
    FROM raw_deliveries WHERE is_valid = 1 GROUP BY delivery_id
), hours AS (
    SELECT hub_id, date_trunc('hour', opens) AS hour_utc FROM spans
    UNION SELECT hub_id, date_trunc('hour', closes) FROM spans WHERE closes IS NOT NULL
)
SELECT hub_id, hour_utc, count(*) FILTER (WHERE date_trunc('hour', opens) = hour_utc) AS opened,
    count(*) FILTER (WHERE date_trunc('hour', closes) = hour_utc) AS closed,
    count(*) FILTER (WHERE opens < hour_utc + INTERVAL 1 HOUR AND (closes IS NULL OR closes >= hour_utc + INTERVAL 1 HOUR)) AS backlog
FROM hours JOIN spans ON spans.hub_id IS NOT DISTINCT FROM hours.hub_id GROUP BY hours.hub_id, hour_utc""".replace(
    "SELECT hub_id, hour_utc, count", "SELECT hours.hub_id, hour_utc, count")

OVERDUE_DELIVERIES_SQL = f"""
WITH states AS (
    SELECT delivery_id, {", ".join(_LAST.format(c) for c in ("order_id", "hub_id", "courier_id", "promised_drop_utc"))},
        bool_or(event_type = 'drop' OR actual_drop_utc IS NOT NULL) AS dropped
    FROM raw_deliveries WHERE is_valid = 1 GROUP BY delivery_id
), clock AS (SELECT max(event_ts_utc) AS t FROM raw_deliveries WHERE is_valid = 1)
SELECT delivery_id, order_id, hub_id, courier_id, promised_drop_utc, date_sub('minute', promised_drop_utc, t) AS minutes_overdue
FROM states, clock WHERE NOT dropped AND promised_drop_utc < t"""

KPI_BY_DISTANCE_BAND_SQL = f"""
WITH metrics AS (
    SELECT CASE WHEN distance_km < 5 THEN 'under 5' WHEN distance_km < 10 THEN '5 to 10' WHEN distance_km < 15 THEN '10 to 15'
            WHEN distance_km >= 15 THEN '15 and over' END AS distance_band,
        date_sub('minute', promised_drop_utc, actual_drop_utc) AS delay_minutes,
        CASE WHEN actual_drop_utc <= promised_drop_utc THEN 1 ELSE 0 END AS is_on_time,
        coalesce(base_cost, 0) + coalesce(fuel_surcharge, 0) + coalesce(other_cost, 0) AS total_cost
    FROM raw_deliveries WHERE is_valid = 1
)
SELECT distance_band, {KPI_SQL_COLUMNS} FROM metrics GROUP BY distance_band"""

SKU_DEMAND_SQL = """
WITH listed AS (
    SELECT order_id, last(payload_json -> '$.items' ORDER BY event_ts_utc, raw_order_id) AS items FROM raw_orders
    WHERE is_valid = 1 AND json_type(payload_json, '$.items') = 'ARRAY' GROUP BY order_id
), items AS (SELECT order_id, unnest(CAST(items AS JSON[])) AS item FROM listed)
SELECT item ->> '$.sku' AS sku, count(DISTINCT order_id) AS orders,
    sum(CASE WHEN json_type(item, '$.qty') IN ('UBIGINT', 'BIGINT') THEN CAST(item ->> '$.qty' AS BIGINT) ELSE 0 END)::BIGINT AS units
FROM items WHERE json_type(item, '$.sku') = 'VARCHAR' GROUP BY sku"""


def _audit_sql(log: str, name: str) -> str:
    said, kind = f"payload_json ->> '$.{name}'", f"json_type(payload_json, '$.{name}')"
    number = name in ("order_value", "promised_eta_min", "base_cost", "fuel_surcharge", "other_cost")
    same = (f"{kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST({said} AS DECIMAL(38,18)) = {name}" if number
            else f"{kind} = 'VARCHAR' AND {said} = {name}")
    return f"""SELECT '{log}' AS log, src_system, '{name}' AS column_name, count(*) AS checked,
        count(*) FILTER (WHERE {name} IS NULL AND {kind} <> 'NULL') AS missing,
        count(*) FILTER (WHERE {name} IS NOT NULL AND NOT coalesce({same}, false)) AS differing
    FROM raw_{log} WHERE {kind} IS NOT NULL GROUP BY src_system"""


PAYLOAD_AUDIT_SQL = " UNION ALL ".join(_audit_sql(log, name) for log, names in payloads.AUDITED.items() for name in names)

REFRESH_CHANGED_DAYS_SQL = """
WITH facts AS (
    SELECT CAST(strftime(promised_drop_utc, '%Y%m%d') AS INTEGER) AS date_key, ingest_ts_ist < TIMESTAMP '2025-01-01' AS old,
        CASE WHEN actual_drop_utc <= promised_drop_utc THEN 1 ELSE 0 END AS on_time
    FROM raw_deliveries WHERE is_valid = 1
), sums AS (
    SELECT date_key, count(*) FILTER (WHERE old) AS b, count(*) AS a, coalesce(sum(on_time) FILTER (WHERE old), 0) AS ob, sum(on_time) AS oa
    FROM facts GROUP BY date_key HAVING bool_or(NOT old)
)
SELECT date_key, b AS facts_before, a AS facts_after, (20000 * ob + b) // (2 * nullif(b, 0)) / 100 AS on_time_rate_before,
    (20000 * oa + a) // (2 * a) / 100 AS on_time_rate_after
FROM sums"""
