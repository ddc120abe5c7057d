"""Ready-to-run jobs over a folder of landed tables.

Each function takes a Spark session and the folder holding the warehouse's
input tables (``raw_orders``, ``raw_deliveries``, ``delivery_feed``,
``order_feed``, ``dim_hub``, ``dim_courier``, ``dim_date``,
``project_settings``, one Parquet file each) and returns a DataFrame. Jobs
that store tables write them under a fresh folder inside the session's
shared checkpoint folder, never into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.functions.measures import reported_cost
from parcelstar.operators import calendar as cal
from parcelstar.operators import facts, kpis, monitoring
from parcelstar.operators.metrics import delivery_metrics, metrics_preview
from parcelstar.operators.staging import stage_deliveries, stage_orders
from parcelstar.plans.warehouse import Sources, load_star
from parcelstar.session import load_time, new_run_dir
from parcelstar.sources.tables import TableStore, read_input


def sources(spark: SparkSession, data_dir: str) -> Sources:
    """The warehouse inputs found in ``data_dir``."""
    return Sources(*(read_input(spark, data_dir, n) for n in
                     ("raw_orders", "raw_deliveries", "dim_hub", "dim_courier", "dim_date")))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_deliveries(read_input(spark, data_dir, "raw_deliveries"))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_metrics(_staged(spark, data_dir))


def _star(spark: SparkSession, data_dir: str, *dimensions: str) -> dict:
    """The named dimensions in a fresh store, and the fact rows as a plan over them.

    A report reads the fact rows once, so they aren't stored first.
    """
    store = TableStore(spark, new_run_dir(spark, "star"))
    return load_star(sources(spark, data_dir), store, load_time(), store_fact=False, dimensions=dimensions)


def _stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "star"))
    keyed = ("dim_hub", "dim_courier")
    return load_star(sources(spark, data_dir), store, load_time(), dimensions=keyed)["fact_delivery"]


# ------------------------------------------------------------------ staging


def stage_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery staging table, written and read back."""
    store = TableStore(spark, new_run_dir(spark, "staging"))
    return store.write(_staged(spark, data_dir), "stg_deliveries")


def stage_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order staging table (latest state per order), written and read back."""
    store = TableStore(spark, new_run_dir(spark, "staging"))
    return store.write(stage_orders(read_input(spark, data_dir, "raw_orders")), "stg_orders")


def delivery_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay, on-time flag and total cost of every valid delivery event."""
    return reported_cost(_metrics(spark, data_dir))


def metrics_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the ten earliest-stored valid delivery events."""
    return reported_cost(metrics_preview(_staged(spark, data_dir), 10))


# ------------------------------------------------------------- direct KPIs


def kpi_overall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_overall(_metrics(spark, data_dir))


def kpi_by_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_hub(_metrics(spark, data_dir))


def top_couriers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_couriers(_metrics(spark, data_dir), 10)


def kpi_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_status(_metrics(spark, data_dir))


def cost_by_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cost_by_currency(_metrics(spark, data_dir))


def collated_hub_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.collated_hub_kpis(_metrics(spark, data_dir))


def delay_quantiles_by_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.delay_quantiles_by_hub(_staged(spark, data_dir))


def distinct_deliveries_by_day_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.distinct_deliveries_by_day_approx(_staged(spark, data_dir))


# ----------------------------------------------------------------- calendar


def _new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.build_dim_date(cal.date_spine(cal.date_bounds(_staged(spark, data_dir))))


def _merged_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.upsert_dim_date(read_input(spark, data_dir, "dim_date"), _new_days(spark, data_dir))


def date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.date_bounds(_staged(spark, data_dir))


def date_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.date_spine(cal.date_bounds(_staged(spark, data_dir)))


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _new_days(spark, data_dir)


def upsert_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged calendar, written as ``dim_date`` and read back."""
    store = TableStore(spark, new_run_dir(spark, "calendar"))
    return store.write(_merged_calendar(spark, data_dir), "dim_date")


def calendar_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_edges(upsert_dim_date_job(spark, data_dir), 5)


# --------------------------------------------------------------- dimensions


def dim_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dim_hub`` grown by the hubs of valid delivery events, written and read back."""
    from parcelstar.operators.dimensions import load_dim_hub

    store = TableStore(spark, new_run_dir(spark, "dims"))
    grown = load_dim_hub(_staged(spark, data_dir), read_input(spark, data_dir, "dim_hub"), load_time())
    return store.write(grown, "dim_hub")


def dim_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dim_courier`` grown by the couriers of valid delivery events, written and read back."""
    from parcelstar.operators.dimensions import load_dim_courier

    store = TableStore(spark, new_run_dir(spark, "dims"))
    grown = load_dim_courier(_staged(spark, data_dir), read_input(spark, data_dir, "dim_courier"),
                             load_time())
    return store.write(grown, "dim_courier")


# --------------------------------------------------------------------- star


def fact_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table, loaded (overwritten) after the dimensions, read back."""
    return reported_cost(_stored_fact(spark, data_dir))


def fact_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_hub", "dim_courier")
    return reported_cost(facts.fact_detail(t["fact_delivery"], t["dim_hub"], t["dim_courier"]))


def reconcile_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.reconcile_counts(_staged(spark, data_dir), _stored_fact(spark, data_dir))


def fact_key_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_hub", "dim_courier", "dim_date")
    return facts.fact_key_gaps(t["fact_delivery"], t["dim_date"])


def kpi_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_date")
    return kpis.kpi_daily(t["fact_delivery"], t["dim_date"])


def kpi_daily_by_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_hub", "dim_date")
    return kpis.kpi_daily_by_hub(t["fact_delivery"], t["dim_hub"], t["dim_date"])


def kpi_daily_by_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_courier", "dim_date")
    return kpis.kpi_daily_by_courier(t["fact_delivery"], t["dim_courier"], t["dim_date"])


def kpi_by_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_courier")
    return kpis.kpi_by_courier(t["fact_delivery"], t["dim_courier"])


def kpi_by_hub_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_hub")
    return kpis.kpi_by_hub_star(t["fact_delivery"], t["dim_hub"])


def top_couriers_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_courier")
    return kpis.top_couriers_star(t["fact_delivery"], t["dim_courier"], 10)


def kpi_by_hub_and_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_hub", "dim_courier")
    return kpis.kpi_by_hub_and_courier(t["fact_delivery"], t["dim_hub"], t["dim_courier"])


def kpi_by_iso_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_date")
    return kpis.kpi_by_iso_week(t["fact_delivery"], t["dim_date"])


def kpi_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_date")
    return kpis.kpi_by_month(t["fact_delivery"], t["dim_date"])


def kpi_weekend_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir, "dim_date")
    return kpis.kpi_weekend_split(t["fact_delivery"], t["dim_date"])


# --------------------------------------------------------------- monitoring


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_orders"), read_input(spark, data_dir, "raw_deliveries")


def recent_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs as one feed. Unsorted: sorting whole logs only to display them would shuffle
    everything; ``monitoring.newest_first`` orders it for display, ``recent_arrivals`` takes the top."""
    return monitoring.recent_raw(*_logs(spark, data_dir))


def recent_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.recent_arrivals(monitoring.recent_raw(*_logs(spark, data_dir)), 10)


def latest_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.latest_rows(
        read_input(spark, data_dir, "raw_orders"), "raw_order_id", 20,
        ["raw_order_id", "order_id", "event_type", "event_ts_utc", "ingest_ts_ist"])


def latest_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.latest_rows(
        read_input(spark, data_dir, "raw_deliveries"), "raw_delivery_id", 30,
        ["raw_delivery_id", "order_id", "delivery_id", "status", "base_cost",
         "fuel_surcharge", "other_cost"])


def sample_orders_job(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return monitoring.sample_rows(read_input(spark, data_dir, "raw_orders"), "raw_order_id", n, seed,
                                  ["raw_order_id", "order_id"])


def event_counts_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.event_counts_by_source(*_logs(spark, data_dir))


def ingest_lag_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.ingest_lag_by_source(*_logs(spark, data_dir))


def late_arrivals_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrivals_by_source(*_logs(spark, data_dir))


def orphan_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, deliveries = _logs(spark, data_dir)
    return monitoring.orphan_deliveries(deliveries, orders)


def upsert_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the reporting time zone to ``Asia/Kolkata`` and store the settings."""
    from parcelstar.operators.settings import upsert_settings

    store = TableStore(spark, new_run_dir(spark, "settings"))
    settings = read_input(spark, data_dir, "project_settings")
    updates = spark.createDataFrame([("timezone", "Asia/Kolkata")], "setting_key string, setting_value string")
    return store.write(upsert_settings(settings, updates), "project_settings")



# ---------------------------------------------------- expected-result SQL
#
# DuckDB statements over the input tables (registered as views under their
# table names) that state what the jobs above return. Tests run them and
# compare. DuckDB rounds decimal ratios through doubles, so rounding is
# written out in integers: with ``x`` in hundredths and ``y`` the count,
# sign(x) * floor((2|x| + y) / 2y) / 100 rounds half away from zero.


def _round2(x: str, y: str) -> str:
    return (f"(CASE WHEN ({y}) = 0 OR ({x}) IS NULL THEN NULL ELSE "
            f"CAST(sign({x}) * ((2 * abs({x}) + ({y})) // (2 * ({y}))) AS DOUBLE) / 100 END)")


_RATE = _round2("10000 * sum(is_on_time)", "count(*)")
_DELAY = _round2("100 * sum(delay_minutes)", "count(delay_minutes)")
_COST = _round2("CAST(sum(total_cost) * 100 AS HUGEINT)", "count(total_cost)")
_KPIS = (f"CAST(count(*) AS BIGINT) AS total_deliveries, "
         f"CAST(sum(is_on_time) AS BIGINT) AS on_time_deliveries, {_RATE} AS on_time_rate_pct, "
         f"{_DELAY} AS avg_delay_minutes, {_COST} AS avg_delivery_cost")

# The five KPI columns over a ``metrics`` relation, for reuse by other statements.
KPI_SQL_COLUMNS = _KPIS

_METRICS_CTE = """metrics AS (
    SELECT *,
        CAST(date_sub('minute', promised_drop_utc, actual_drop_utc) AS INTEGER) AS delay_minutes,
        CASE WHEN actual_drop_utc <= promised_drop_utc THEN 1 ELSE 0 END AS is_on_time,
        CAST(COALESCE(base_cost, 0) + COALESCE(fuel_surcharge, 0) + COALESCE(other_cost, 0)
             AS DECIMAL(12,2)) AS total_cost
    FROM raw_deliveries WHERE is_valid = 1
)"""

_DAY_COLUMNS = ["iso_year", "iso_week", "year_num", "quarter_num", "month_num", "month_name",
                "day_of_month", "day_of_week", "day_name", "is_weekend"]

def calendar_cte(deliveries: str = "raw_deliveries") -> str:
    """CTEs ``bounds``, ``spine``, ``new_days``, ``calendar`` and ``star`` over a delivery log.

    ``star`` needs a ``metrics`` CTE over the same log.
    """
    return """bounds AS (
    SELECT CAST(min(promised_drop_utc) AS DATE) AS start_dt,
           CAST(max(coalesce(actual_drop_utc, promised_drop_utc)) AS DATE) AS end_dt
    FROM """ + deliveries + """ WHERE is_valid = 1
), spine AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(start_dt AS TIMESTAMP),
                                 CAST(greatest(start_dt, coalesce(end_dt, start_dt)) AS TIMESTAMP),
                                 INTERVAL 1 DAY) AS g(d)
    WHERE start_dt IS NOT NULL
), new_days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
        CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
        CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter_num,
        CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%b') AS month_name,
        CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
        strftime(d, '%a') AS day_name, CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
    FROM spine
), calendar AS (
    SELECT coalesce(e.date_key, n.date_key) AS date_key,
        CASE WHEN n.date_key IS NOT NULL THEN n.full_date ELSE e.full_date END AS full_date,
        """ + ",\n        ".join(
        f"CASE WHEN e.date_key IS NOT NULL THEN e.{c} ELSE n.{c} END AS {c}" for c in _DAY_COLUMNS) + """
    FROM dim_date e FULL OUTER JOIN new_days n ON e.date_key = n.date_key
), star AS (
    SELECT m.*, CAST(strftime(promised_drop_utc, '%Y%m%d') AS INTEGER) AS date_key FROM metrics m
)"""


def metrics_cte(deliveries: str = "raw_deliveries") -> str:
    """CTE ``metrics``: the valid events of a delivery log with their measures."""
    return _METRICS_CTE.replace("FROM raw_deliveries WHERE", f"FROM {deliveries} WHERE")


_CALENDAR_CTE = calendar_cte()

_WITH_STAR = f"WITH {_METRICS_CTE}, {_CALENDAR_CTE}"

STAGE_DELIVERIES_SQL = """
SELECT raw_delivery_id, delivery_id, order_id, courier_id, hub_id, status, promised_drop_utc,
       actual_drop_utc, distance_km, base_cost, fuel_surcharge, other_cost, currency
FROM raw_deliveries WHERE is_valid = 1"""

STAGE_ORDERS_SQL = """
SELECT order_id, latest_event_ts, customer_id, store_id, order_value, payment_method, promised_eta_min
FROM (
    SELECT *, max(event_ts_utc) OVER (PARTITION BY order_id) AS latest_event_ts,
        row_number() OVER (PARTITION BY order_id ORDER BY event_ts_utc DESC, raw_order_id DESC) AS rn
    FROM raw_orders WHERE is_valid = 1
) WHERE rn = 1"""

DELIVERY_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT delivery_id, order_id, courier_id, hub_id, status, promised_drop_utc, actual_drop_utc,
       delay_minutes, is_on_time, total_cost, currency FROM metrics"""

METRICS_PREVIEW_SQL = f"""
WITH {_METRICS_CTE}
SELECT raw_delivery_id, delivery_id, order_id, courier_id, hub_id, status, promised_drop_utc,
       actual_drop_utc, delay_minutes, is_on_time, total_cost, currency
FROM metrics ORDER BY raw_delivery_id LIMIT 10"""

KPI_OVERALL_SQL = f"WITH {_METRICS_CTE} SELECT {_KPIS} FROM metrics"

KPI_BY_HUB_SQL = f"""
WITH {_METRICS_CTE}
SELECT hub_id, CAST(count(*) AS BIGINT) AS total_deliveries, {_RATE} AS on_time_rate_pct,
       {_COST} AS avg_cost, {_DELAY} AS avg_delay
FROM metrics GROUP BY hub_id ORDER BY on_time_rate_pct DESC, hub_id ASC NULLS FIRST"""

TOP_COURIERS_SQL = f"""
WITH {_METRICS_CTE}
SELECT courier_id, CAST(count(*) AS BIGINT) AS total_jobs, {_RATE} AS on_time_rate_pct,
       {_COST} AS avg_cost, {_DELAY} AS avg_delay
FROM metrics GROUP BY courier_id
ORDER BY on_time_rate_pct DESC, courier_id ASC NULLS FIRST LIMIT 10"""

KPI_BY_STATUS_SQL = f"""
WITH {_METRICS_CTE}
SELECT status, {_KPIS} FROM metrics GROUP BY status
ORDER BY total_deliveries DESC, status ASC NULLS FIRST"""

COST_BY_CURRENCY_SQL = f"""
WITH {_METRICS_CTE}
SELECT currency, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost, {_COST} AS avg_cost
FROM metrics GROUP BY currency ORDER BY deliveries DESC, currency ASC NULLS FIRST"""

KPI_BY_HUB_AND_COURIER_SQL = f"""
WITH {_METRICS_CTE}
SELECT hub_id, courier_id, {_KPIS} FROM metrics
WHERE hub_id IS NOT NULL AND courier_id IS NOT NULL GROUP BY hub_id, courier_id ORDER BY 1, 2"""

COLLATED_HUB_KPIS_SQL = f"""
WITH {_METRICS_CTE}
SELECT min(hub_id) AS hub_id, CAST(count(*) AS BIGINT) AS total_deliveries,
       {_RATE} AS on_time_rate_pct, {_COST} AS avg_cost, {_DELAY} AS avg_delay
FROM metrics GROUP BY lower(strip_accents(hub_id))"""

DATE_BOUNDS_SQL = f"WITH {_CALENDAR_CTE.split(', spine AS')[0]} SELECT start_dt, end_dt FROM bounds"

DATE_SPINE_SQL = f"{_WITH_STAR} SELECT d FROM spine"

DIM_DATE_SQL = f"{_WITH_STAR} SELECT * FROM new_days"

UPSERT_DIM_DATE_SQL = f"{_WITH_STAR} SELECT * FROM calendar"

CALENDAR_EDGES_SQL = f"""{_WITH_STAR}
SELECT * FROM calendar QUALIFY row_number() OVER (ORDER BY full_date, date_key) <= 5
   OR row_number() OVER (ORDER BY full_date DESC, date_key DESC) <= 5"""

KPI_DAILY_SQL = f"""{_WITH_STAR}
SELECT c.full_date, {_KPIS} FROM star s JOIN calendar c USING (date_key)
GROUP BY c.full_date ORDER BY c.full_date"""

KPI_DAILY_BY_HUB_SQL = f"""{_WITH_STAR}
SELECT c.full_date, s.hub_id, {_KPIS} FROM star s JOIN calendar c USING (date_key)
WHERE s.hub_id IS NOT NULL GROUP BY c.full_date, s.hub_id ORDER BY 1, 2"""

KPI_DAILY_BY_COURIER_SQL = f"""{_WITH_STAR}
SELECT c.full_date, s.courier_id, {_KPIS} FROM star s JOIN calendar c USING (date_key)
WHERE s.courier_id IS NOT NULL GROUP BY c.full_date, s.courier_id ORDER BY 1, 2"""

KPI_BY_COURIER_SQL = f"""
WITH {_METRICS_CTE}
SELECT courier_id, {_KPIS} FROM metrics WHERE courier_id IS NOT NULL GROUP BY courier_id
ORDER BY on_time_rate_pct DESC, courier_id"""

KPI_BY_HUB_STAR_SQL = f"""
WITH {_METRICS_CTE}
SELECT hub_id, {_KPIS} FROM metrics WHERE hub_id IS NOT NULL GROUP BY hub_id
ORDER BY on_time_rate_pct DESC, hub_id"""

TOP_COURIERS_STAR_SQL = KPI_BY_COURIER_SQL + " LIMIT 10"

KPI_BY_ISO_WEEK_SQL = f"""{_WITH_STAR}
SELECT c.iso_year, c.iso_week, {_KPIS} FROM star s JOIN calendar c USING (date_key)
GROUP BY c.iso_year, c.iso_week ORDER BY 1, 2"""

KPI_BY_MONTH_SQL = f"""{_WITH_STAR}
SELECT c.year_num, c.month_num, {_KPIS} FROM star s JOIN calendar c USING (date_key)
GROUP BY c.year_num, c.month_num ORDER BY 1, 2"""

KPI_WEEKEND_SPLIT_SQL = f"""{_WITH_STAR}
SELECT c.is_weekend, {_KPIS} FROM star s JOIN calendar c USING (date_key)
GROUP BY c.is_weekend ORDER BY 1"""

FACT_DETAIL_SQL = f"""
WITH {_METRICS_CTE}
SELECT delivery_id, hub_id, courier_id, delay_minutes, is_on_time, total_cost
FROM metrics WHERE hub_id IS NOT NULL AND courier_id IS NOT NULL"""

RECONCILE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS staging_rows, CAST(count(*) AS BIGINT) AS fact_rows
FROM raw_deliveries WHERE is_valid = 1"""

FACT_KEY_GAPS_SQL = f"""{_WITH_STAR}
SELECT CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE hub_id IS NULL) AS BIGINT) AS null_hub_key,
       CAST(count(*) FILTER (WHERE courier_id IS NULL) AS BIGINT) AS null_courier_key,
       CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS null_date_key,
       CAST(count(*) FILTER (WHERE date_key IS NOT NULL
            AND date_key NOT IN (SELECT date_key FROM calendar)) AS BIGINT) AS date_key_missing
FROM star"""

RECENT_RAW_SQL = """
SELECT 'orders' AS table_name, raw_order_id AS raw_id, order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_orders
UNION ALL
SELECT 'deliveries', raw_delivery_id, order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_deliveries
ORDER BY ingest_ts_ist DESC, table_name, raw_id DESC"""

RECENT_ARRIVALS_SQL = RECENT_RAW_SQL + " LIMIT 10"

LATEST_ORDERS_SQL = """
SELECT raw_order_id, order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_orders ORDER BY raw_order_id DESC LIMIT 20"""

LATEST_DELIVERIES_SQL = """
SELECT raw_delivery_id, order_id, delivery_id, status, base_cost, fuel_surcharge, other_cost
FROM raw_deliveries ORDER BY raw_delivery_id DESC LIMIT 30"""

EVENT_COUNTS_BY_SOURCE_SQL = """
SELECT log, src_system, event_type, is_valid, CAST(count(*) AS BIGINT) AS events FROM (
    SELECT 'orders' AS log, src_system, event_type, is_valid FROM raw_orders
    UNION ALL
    SELECT 'deliveries', src_system, event_type, is_valid FROM raw_deliveries
) GROUP BY ALL"""

INGEST_LAG_BY_SOURCE_SQL = """
SELECT log, src_system, CAST(count(*) AS BIGINT) AS events, min(lag_ms) AS min_lag_ms,
       max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms FROM (
    SELECT 'orders' AS log, src_system,
           epoch_ms(ingest_ts_ist - INTERVAL 330 MINUTE) - epoch_ms(event_ts_utc) AS lag_ms
    FROM raw_orders
    UNION ALL
    SELECT 'deliveries', src_system,
           epoch_ms(ingest_ts_ist - INTERVAL 330 MINUTE) - epoch_ms(event_ts_utc)
    FROM raw_deliveries
) GROUP BY ALL"""

ORPHAN_DELIVERIES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS delivery_events,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries
FROM raw_deliveries d
WHERE is_valid = 1
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.is_valid = 1 AND o.order_id = d.order_id)
GROUP BY order_id"""

UPSERT_SETTINGS_SQL = """
SELECT setting_key,
       CASE WHEN setting_key = 'timezone' THEN 'Asia/Kolkata' ELSE setting_value END AS setting_value
FROM project_settings
UNION ALL
SELECT 'timezone', 'Asia/Kolkata'
WHERE NOT EXISTS (SELECT 1 FROM project_settings WHERE setting_key = 'timezone')"""

LATE_ARRIVALS_BY_SOURCE_SQL = """
SELECT log, src_system, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lag_ms > 86400000) AS BIGINT) AS late_events,
       """ + _round2("10000 * count(*) FILTER (WHERE lag_ms > 86400000)", "count(*)") + """ AS late_share_pct
FROM (
    SELECT 'orders' AS log, src_system,
           epoch_ms(ingest_ts_ist - INTERVAL 330 MINUTE) - epoch_ms(event_ts_utc) AS lag_ms
    FROM raw_orders
    UNION ALL
    SELECT 'deliveries', src_system,
           epoch_ms(ingest_ts_ist - INTERVAL 330 MINUTE) - epoch_ms(event_ts_utc)
    FROM raw_deliveries
) GROUP BY ALL"""
