"""Whole-warehouse runs over a folder of landed tables.

Like :mod:`parcelstar.plans.reports`, each function takes a Spark session
and the input folder and returns a DataFrame; every run stores its tables
under its own fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.operators import ingest
from parcelstar.plans.landing import (
    delivery_log,
    land_delivery_batch,
    land_order_batch,
    order_log,
    quarantine_log,
)
from parcelstar.plans import reports
from parcelstar.plans.reports import sources
from parcelstar.plans.warehouse import STORED_TABLES, VIEW_NAMES, Sources, build_warehouse, table_counts
from parcelstar.session import load_time, new_run_dir
from parcelstar.sources.export import export_csv
from parcelstar.sources.tables import TableStore, read_input

EXPORTED_VIEWS = ["vw_kpi_daily", "vw_kpi_daily_by_hub", "vw_kpi_by_courier"]


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------------------ landing


def ingest_delivery_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivery feed into the delivery log; return the appended rows."""
    root = new_run_dir(spark, "landing")
    log = delivery_log(spark, [_input_path(data_dir, "raw_deliveries")], root)
    return land_delivery_batch(read_input(spark, data_dir, "delivery_feed"), log,
                               quarantine_log(spark, root, "deliveries"))


def ingest_order_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order feed into the order log; return the appended rows."""
    root = new_run_dir(spark, "landing")
    log = order_log(spark, [_input_path(data_dir, "raw_orders")], root)
    return land_order_batch(read_input(spark, data_dir, "order_feed"), log,
                            quarantine_log(spark, root, "orders"))


def contract_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming row that breaks its log's schema, once per broken rule, quarantined."""
    rejects = ingest.contract_rejects(read_input(spark, data_dir, "delivery_feed"),
                                      read_input(spark, data_dir, "order_feed"))
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    return store.write(rejects, "contract_rejects")


def unique_delivery_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key verdict (new, already landed, repeated in the feed) of each incoming delivery row."""
    return ingest.delivery_key_verdicts(read_input(spark, data_dir, "delivery_feed"),
                                        read_input(spark, data_dir, "raw_deliveries"))


def rejects_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected incoming rows per feed and reason, as landing both feeds would reject them."""
    sent = ingest.delivery_rejects(read_input(spark, data_dir, "delivery_feed"),
                                   read_input(spark, data_dir, "raw_deliveries"))
    return ingest.rejects_summary(sent.unionByName(ingest.order_rejects(read_input(spark, data_dir, "order_feed"))))


# ---------------------------------------------------------------- warehouse


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, dimensions, calendar and fact; one row per stored table with its size."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    tables = build_warehouse(spark, sources(spark, data_dir), store, load_time())
    return table_counts(tables, STORED_TABLES)


def warehouse_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twice per fact mode and compare table sizes after each run."""
    src = sources(spark, data_dir)
    results = []
    for mode in ("overwrite", "append"):
        store = TableStore(spark, new_run_dir(spark, f"rerun-{mode}"))
        first = table_counts(build_warehouse(spark, src, store, load_time(), fact_mode=mode,
                                             register=False), STORED_TABLES)
        first_rows = {r.table_name: r.row_count for r in first.collect()}
        second = table_counts(build_warehouse(spark, src, store, load_time(), fact_mode=mode,
                                              register=False), STORED_TABLES)
        for r in second.collect():
            results.append((mode, r.table_name, first_rows[r.table_name], r.row_count))
    return spark.createDataFrame(
        results, "mode string, table_name string, rows_after_first bigint, rows_after_second bigint")


def sql_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish its views and count each view's rows in SQL."""
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    build_warehouse(spark, sources(spark, data_dir), store, load_time(), register=True)
    return view_counts(spark)


def view_counts(spark: SparkSession) -> DataFrame:
    """Row count of each published view, counted through SQL."""
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEW_NAMES)
    return spark.sql(sql)


def export_views(spark: SparkSession, folder: str, views: list[str] = EXPORTED_VIEWS) -> DataFrame:
    """Export published views as CSV, one sub-folder per view; rows written per view."""
    written = [(v, export_csv(spark.table(v), f"{folder.rstrip('/')}/{v}")) for v in views]
    return spark.createDataFrame(written, "view_name string, rows_written bigint")


def csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and export the daily, daily-by-hub and courier KPI views as CSV."""
    root = new_run_dir(spark, "warehouse")
    build_warehouse(spark, sources(spark, data_dir), TableStore(spark, root), load_time(), register=True)
    return export_views(spark, f"{root}/exports")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds, rebuild the warehouse on the grown logs, publish and export.

    Returns the row count of every stored table after the run.
    """
    root = new_run_dir(spark, "refresh")
    now = load_time()
    dlog = delivery_log(spark, [_input_path(data_dir, "raw_deliveries")], root)
    olog = order_log(spark, [_input_path(data_dir, "raw_orders")], root)
    land_order_batch(read_input(spark, data_dir, "order_feed"), olog, quarantine_log(spark, root, "orders"))
    land_delivery_batch(read_input(spark, data_dir, "delivery_feed"), dlog,
                        quarantine_log(spark, root, "deliveries"))
    seed = sources(spark, data_dir)
    src = Sources(olog.read(), dlog.read(), seed.dim_hub, seed.dim_courier, seed.dim_date)
    tables = build_warehouse(spark, src, TableStore(spark, f"{root}/warehouse"), now, register=True)
    export_views(spark, f"{root}/exports")
    tables = dict(tables, raw_orders=src.raw_orders, raw_deliveries=src.raw_deliveries)
    return table_counts(tables, ["raw_orders", "raw_deliveries", *STORED_TABLES])



# ---------------------------------------------------- expected-result SQL
#
# DuckDB statements over the input tables (registered as views under their
# table names) that state what the jobs above return. Times round to the
# millisecond with halves up; doubles become decimals through their
# shortest text; ties between rows are broken in the same total order the
# jobs use (arrival, batch, then the row's columns, NULLs first).

_RAW_DELIVERY_COLS = [
    "raw_delivery_id", "src_system", "event_type", "event_ts_utc", "ingest_ts_ist", "order_id",
    "delivery_id", "courier_id", "hub_id", "status", "promised_drop_utc", "actual_drop_utc",
    "distance_km", "base_cost", "fuel_surcharge", "other_cost", "currency", "payload_json",
    "is_valid", "validation_notes"]
_RAW_ORDER_COLS = [
    "raw_order_id", "src_system", "event_type", "event_ts_utc", "ingest_ts_ist", "order_id",
    "customer_id", "store_id", "order_value", "payment_method", "promised_eta_min", "payload_json",
    "is_valid", "validation_notes"]


def _ms(c: str) -> str:
    return f"make_timestamp((epoch_us({c}) + 500) // 1000 * 1000)"


def _dec(c: str, t: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS {t})"


def _rules(required, limits, decimals) -> str:
    checks = [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in required]
    checks += [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in limits]
    checks += [f"CASE WHEN {c} IS NOT NULL AND {_dec(c, t)} IS NULL THEN 'range:{c}' END"
               for c, t in decimals]
    checks.append("CASE WHEN payload_json IS NOT NULL AND NOT json_valid(payload_json) "
                  "THEN 'json:payload_json' END")
    return "list_filter([" + ",\n        ".join(checks) + "], lambda x: x IS NOT NULL)"


_D_DECIMALS = [("distance_km", "DECIMAL(8,3)"), ("base_cost", "DECIMAL(12,2)"),
               ("fuel_surcharge", "DECIMAL(12,2)"), ("other_cost", "DECIMAL(12,2)")]
_D_RULES = _rules(
    ["src_system", "event_type", "event_ts_utc", "order_id", "delivery_id", "payload_json"],
    [("src_system", 64), ("event_type", 32), ("order_id", 64), ("delivery_id", 64), ("courier_id", 64),
     ("hub_id", 64), ("status", 32), ("currency", 3), ("validation_notes", 255)],
    _D_DECIMALS)
_O_RULES = _rules(
    ["src_system", "event_type", "event_ts_utc", "order_id", "payload_json"],
    [("src_system", 64), ("event_type", 32), ("order_id", 64), ("customer_id", 64), ("store_id", 64),
     ("payment_method", 32), ("validation_notes", 255)],
    [("order_value", "DECIMAL(12,2)")])

_NF = " NULLS FIRST"
_D_TIE = ", ".join(c + _NF for c in [
    "src_system", "order_id", "courier_id", "hub_id", "status", "promised_drop_utc", "actual_drop_utc",
    "distance_km", "base_cost", "fuel_surcharge", "other_cost", "currency", "payload_json", "is_valid",
    "validation_notes", "o_event_ts", "o_promised", "o_actual", "o_distance", "o_base", "o_fuel",
    "o_other", "o_valid"])
_O_ORDER = ", ".join(c + _NF for c in [
    "arrival_ts", "batch_id", "src_system", "event_type", "event_ts_utc", "ingest_ts_ist", "order_id",
    "customer_id", "store_id", "order_value", "payment_method", "promised_eta_min", "payload_json",
    "is_valid", "validation_notes", "o_event_ts", "o_value", "o_valid"])

LANDING_CTE = f"""d_checked AS (
    SELECT *, {_D_RULES} AS broken FROM (SELECT DISTINCT * FROM delivery_feed)
), d_passing AS (
    SELECT batch_id, arrival_ts, src_system, event_type, {_ms('event_ts_utc')} AS event_ts_utc,
        {_ms("arrival_ts + INTERVAL 330 MINUTE")} AS ingest_ts_ist, order_id, delivery_id, courier_id,
        hub_id, status, {_ms('promised_drop_utc')} AS promised_drop_utc,
        {_ms('actual_drop_utc')} AS actual_drop_utc, {_dec('distance_km', 'DECIMAL(8,3)')} AS distance_km,
        {_dec('base_cost', 'DECIMAL(12,2)')} AS base_cost,
        {_dec('fuel_surcharge', 'DECIMAL(12,2)')} AS fuel_surcharge,
        {_dec('other_cost', 'DECIMAL(12,2)')} AS other_cost, currency, payload_json,
        coalesce(is_valid, 1) AS is_valid, validation_notes,
        event_ts_utc AS o_event_ts, promised_drop_utc AS o_promised, actual_drop_utc AS o_actual,
        distance_km AS o_distance, base_cost AS o_base, fuel_surcharge AS o_fuel,
        other_cost AS o_other, is_valid AS o_valid
    FROM d_checked WHERE len(broken) = 0
), d_verdicts AS (
    SELECT p.*,
        CASE WHEN EXISTS (SELECT 1 FROM raw_deliveries h WHERE h.delivery_id = p.delivery_id
                          AND h.event_ts_utc = p.event_ts_utc AND h.event_type = p.event_type)
             THEN 'history'
             WHEN row_number() OVER (PARTITION BY delivery_id, event_ts_utc, event_type
                                     ORDER BY arrival_ts, batch_id, {_D_TIE}) = 1 THEN 'accepted'
             ELSE 'feed' END AS verdict
    FROM d_passing p
), delivery_accepted AS (
    SELECT (SELECT coalesce(max(raw_delivery_id), 0) FROM raw_deliveries)
           + row_number() OVER (ORDER BY arrival_ts, batch_id, delivery_id, event_ts_utc, event_type)
           AS raw_delivery_id, *
    FROM d_verdicts WHERE verdict = 'accepted'
), o_checked AS (
    SELECT *, {_O_RULES} AS broken FROM (SELECT DISTINCT * FROM order_feed)
), o_passing AS (
    SELECT batch_id, arrival_ts, src_system, event_type, {_ms('event_ts_utc')} AS event_ts_utc,
        {_ms("arrival_ts + INTERVAL 330 MINUTE")} AS ingest_ts_ist, order_id, customer_id, store_id,
        {_dec('order_value', 'DECIMAL(12,2)')} AS order_value, payment_method, promised_eta_min,
        payload_json, coalesce(is_valid, 1) AS is_valid, validation_notes,
        event_ts_utc AS o_event_ts, order_value AS o_value, is_valid AS o_valid
    FROM o_checked WHERE len(broken) = 0
), order_accepted AS (
    SELECT (SELECT coalesce(max(raw_order_id), 0) FROM raw_orders)
           + row_number() OVER (ORDER BY {_O_ORDER}) AS raw_order_id, *
    FROM o_passing
), all_rejects AS (
    SELECT 'deliveries' AS feed, batch_id, arrival_ts, order_id, delivery_id, unnest(broken) AS reason
    FROM d_checked WHERE len(broken) > 0
    UNION ALL
    SELECT 'orders', batch_id, arrival_ts, order_id, NULL, unnest(broken) FROM o_checked WHERE len(broken) > 0
)"""

INGEST_DELIVERY_FEED_SQL = (f"WITH {LANDING_CTE} SELECT {', '.join(_RAW_DELIVERY_COLS)} "
                            "FROM delivery_accepted")

INGEST_ORDER_FEED_SQL = f"WITH {LANDING_CTE} SELECT {', '.join(_RAW_ORDER_COLS)} FROM order_accepted"

CONTRACT_REJECTS_SQL = f"WITH {LANDING_CTE} SELECT * FROM all_rejects"

REJECTS_SUMMARY_SQL = f"""WITH {LANDING_CTE}
SELECT feed, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM (
    SELECT feed, reason FROM all_rejects
    UNION ALL
    SELECT 'deliveries', 'duplicate:' || verdict FROM d_verdicts WHERE verdict <> 'accepted'
) GROUP BY feed, reason"""

UNIQUE_DELIVERY_EVENTS_SQL = f"""
WITH rows AS (
    SELECT batch_id, arrival_ts, delivery_id, {_ms('event_ts_utc')} AS event_ts_utc, event_type,
        src_system, order_id, courier_id, hub_id, status, promised_drop_utc, actual_drop_utc,
        distance_km, base_cost, fuel_surcharge, other_cost, currency, payload_json, is_valid,
        validation_notes, event_ts_utc AS o_event_ts
    FROM (SELECT DISTINCT * FROM delivery_feed)
    WHERE delivery_id IS NOT NULL AND event_ts_utc IS NOT NULL AND event_type IS NOT NULL
)
SELECT batch_id, arrival_ts, delivery_id, event_ts_utc, event_type,
    CASE WHEN EXISTS (SELECT 1 FROM raw_deliveries h WHERE h.delivery_id = r.delivery_id
                      AND h.event_ts_utc = r.event_ts_utc AND h.event_type = r.event_type) THEN 'history'
         WHEN row_number() OVER (PARTITION BY delivery_id, event_ts_utc, event_type
             ORDER BY arrival_ts, batch_id, {", ".join(c + _NF for c in [
                 "src_system", "order_id", "courier_id", "hub_id", "status", "promised_drop_utc",
                 "actual_drop_utc", "distance_km", "base_cost", "fuel_surcharge", "other_cost",
                 "currency", "payload_json", "is_valid", "validation_notes", "o_event_ts"])}) = 1
         THEN 'accepted' ELSE 'feed' END AS verdict
FROM rows r"""


def _table_count_sql(deliveries: str, orders: str) -> str:
    """Row counts of the stored tables after a build over the given logs."""
    return f"""
    SELECT 'stg_orders' AS table_name,
           CAST((SELECT count(DISTINCT order_id) FROM {orders} WHERE is_valid = 1) AS BIGINT) AS row_count
    UNION ALL SELECT 'stg_deliveries', (SELECT count(*) FROM {deliveries} WHERE is_valid = 1)
    UNION ALL SELECT 'dim_hub', (SELECT count(*) FROM dim_hub) + (
        SELECT count(DISTINCT hub_id) FROM {deliveries} WHERE is_valid = 1 AND hub_id IS NOT NULL
        AND hub_id NOT IN (SELECT hub_id FROM dim_hub))
    UNION ALL SELECT 'dim_courier', (SELECT count(*) FROM dim_courier) + (
        SELECT count(DISTINCT courier_id) FROM {deliveries} WHERE is_valid = 1
        AND courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM dim_courier))
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar)
    UNION ALL SELECT 'fact_delivery', (SELECT count(*) FROM {deliveries} WHERE is_valid = 1)"""


_BUILD_CTE = f"{reports.metrics_cte()}, {reports.calendar_cte()}"

BUILD_WAREHOUSE_SQL = (f"WITH {_BUILD_CTE}, counts AS ({_table_count_sql('raw_deliveries', 'raw_orders')}) "
                       "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts")

WAREHOUSE_RERUN_SQL = f"""WITH {_BUILD_CTE}, counts AS ({_table_count_sql('raw_deliveries', 'raw_orders')})
SELECT m.mode, table_name, CAST(row_count AS BIGINT) AS rows_after_first,
       CAST(CASE WHEN m.mode = 'append' AND table_name = 'fact_delivery' THEN 2 * row_count
                 ELSE row_count END AS BIGINT) AS rows_after_second
FROM counts, (VALUES ('overwrite'), ('append')) AS m(mode)"""

FULL_REFRESH_SQL = f"""WITH {LANDING_CTE},
grown_deliveries AS (
    SELECT {', '.join(_RAW_DELIVERY_COLS)} FROM raw_deliveries
    UNION ALL SELECT {', '.join(_RAW_DELIVERY_COLS)} FROM delivery_accepted
), grown_orders AS (
    SELECT {', '.join(_RAW_ORDER_COLS)} FROM raw_orders
    UNION ALL SELECT {', '.join(_RAW_ORDER_COLS)} FROM order_accepted
), {reports.metrics_cte('grown_deliveries')}, {reports.calendar_cte('grown_deliveries')},
counts AS (
    SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM grown_orders) AS row_count
    UNION ALL SELECT 'raw_deliveries', (SELECT count(*) FROM grown_deliveries)
    UNION ALL {_table_count_sql('grown_deliveries', 'grown_orders')}
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts"""

_VIEW_COUNTS = f"""
    SELECT 'vw_recent_raw' AS view_name,
           (SELECT count(*) FROM raw_orders) + (SELECT count(*) FROM raw_deliveries) AS n
    UNION ALL SELECT 'vw_delivery_metrics', (SELECT count(*) FROM metrics)
    UNION ALL SELECT 'vw_kpi_daily', (SELECT count(DISTINCT c.full_date) FROM star s JOIN calendar c USING (date_key))
    UNION ALL SELECT 'vw_kpi_daily_by_hub', (SELECT count(*) FROM (SELECT DISTINCT c.full_date, s.hub_id
        FROM star s JOIN calendar c USING (date_key) WHERE s.hub_id IS NOT NULL))
    UNION ALL SELECT 'vw_kpi_by_courier', (SELECT count(DISTINCT courier_id) FROM metrics)"""

SQL_VIEWS_SQL = (f"WITH {_BUILD_CTE}, v AS ({_VIEW_COUNTS}) "
                 "SELECT view_name, CAST(n AS BIGINT) AS row_count FROM v")

CSV_EXPORT_SQL = (f"WITH {_BUILD_CTE}, v AS ({_VIEW_COUNTS}) SELECT view_name, CAST(n AS BIGINT) AS rows_written "
                  "FROM v WHERE view_name IN ('vw_kpi_daily', 'vw_kpi_daily_by_hub', 'vw_kpi_by_courier')")
