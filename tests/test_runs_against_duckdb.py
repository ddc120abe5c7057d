"""Landing, warehouse and streaming jobs return what their DuckDB statements return."""

import os

import pytest

from helpers import duck, same_multiset
from parcelstar.plans import reports, runs
from parcelstar.streaming import jobs as streams

CASES = {
    "ingest_delivery_feed": (runs.ingest_delivery_feed_job, runs.INGEST_DELIVERY_FEED_SQL),
    "ingest_order_feed": (runs.ingest_order_feed_job, runs.INGEST_ORDER_FEED_SQL),
    "contract_rejects": (runs.contract_rejects_job, runs.CONTRACT_REJECTS_SQL),
    "rejects_summary": (runs.rejects_summary_job, runs.REJECTS_SUMMARY_SQL),
    "unique_delivery_events": (runs.unique_delivery_events_job, runs.UNIQUE_DELIVERY_EVENTS_SQL),
    "build_warehouse": (runs.build_warehouse_job, runs.BUILD_WAREHOUSE_SQL),
    "warehouse_rerun": (runs.warehouse_rerun_job, runs.WAREHOUSE_RERUN_SQL),
    "full_refresh": (runs.full_refresh_job, runs.FULL_REFRESH_SQL),
    "sql_views": (runs.sql_views_job, runs.SQL_VIEWS_SQL),
    "csv_export": (runs.csv_export_job, runs.CSV_EXPORT_SQL),
    "stream_delivery_feed": (streams.stream_delivery_feed_job, runs.INGEST_DELIVERY_FEED_SQL),
    "stream_order_feed": (streams.stream_order_feed_job, runs.INGEST_ORDER_FEED_SQL),
    "stream_stage_deliveries": (streams.stream_stage_deliveries_job, reports.STAGE_DELIVERIES_SQL),
    "stream_stage_orders": (streams.stream_stage_orders_job, reports.STAGE_ORDERS_SQL),
    "stream_kpi_by_hub": (streams.stream_kpi_by_hub_job, reports.KPI_BY_HUB_SQL),
    "stream_kpi_daily": (streams.stream_kpi_daily_job, streams.KPI_BY_PROMISED_DAY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, con, name):
    job, sql = CASES[name]
    assert same_multiset(job(spark, folder).collect(), con.execute(sql).fetchall())
