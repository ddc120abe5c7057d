"""Every query with an expected-result statement returns what DuckDB returns on the same tables."""

import pytest

from helpers import duck, norm_rows, same_multiset
from parcelstar.plans import reports as r

# (job, expected-result SQL, whether row order is part of the result)
CASES = {
    "stage_deliveries": (r.stage_deliveries_job, r.STAGE_DELIVERIES_SQL, False),
    "stage_orders": (r.stage_orders_job, r.STAGE_ORDERS_SQL, False),
    "delivery_metrics": (r.delivery_metrics_job, r.DELIVERY_METRICS_SQL, False),
    "metrics_preview": (r.metrics_preview_job, r.METRICS_PREVIEW_SQL, True),
    "kpi_overall": (r.kpi_overall_job, r.KPI_OVERALL_SQL, False),
    "kpi_by_hub": (r.kpi_by_hub_job, r.KPI_BY_HUB_SQL, True),
    "top_couriers": (r.top_couriers_job, r.TOP_COURIERS_SQL, True),
    "collated_hub_kpis": (r.collated_hub_kpis_job, r.COLLATED_HUB_KPIS_SQL, False),
    "kpi_by_status": (r.kpi_by_status_job, r.KPI_BY_STATUS_SQL, False),
    "cost_by_currency": (r.cost_by_currency_job, r.COST_BY_CURRENCY_SQL, True),
    "kpi_by_hub_and_courier": (r.kpi_by_hub_and_courier_job, r.KPI_BY_HUB_AND_COURIER_SQL, True),
    "late_arrivals_by_source": (r.late_arrivals_by_source_job, r.LATE_ARRIVALS_BY_SOURCE_SQL, False),
    "date_bounds": (r.date_bounds_job, r.DATE_BOUNDS_SQL, False),
    "date_spine": (r.date_spine_job, r.DATE_SPINE_SQL, False),
    "dim_date": (r.dim_date_job, r.DIM_DATE_SQL, False),
    "upsert_dim_date": (r.upsert_dim_date_job, r.UPSERT_DIM_DATE_SQL, False),
    "calendar_edges": (r.calendar_edges_job, r.CALENDAR_EDGES_SQL, False),
    "kpi_daily": (r.kpi_daily_job, r.KPI_DAILY_SQL, True),
    "kpi_daily_by_hub": (r.kpi_daily_by_hub_job, r.KPI_DAILY_BY_HUB_SQL, True),
    "kpi_daily_by_courier": (r.kpi_daily_by_courier_job, r.KPI_DAILY_BY_COURIER_SQL, True),
    "kpi_by_courier": (r.kpi_by_courier_job, r.KPI_BY_COURIER_SQL, True),
    "kpi_by_hub_star": (r.kpi_by_hub_star_job, r.KPI_BY_HUB_STAR_SQL, True),
    "top_couriers_star": (r.top_couriers_star_job, r.TOP_COURIERS_STAR_SQL, True),
    "kpi_by_iso_week": (r.kpi_by_iso_week_job, r.KPI_BY_ISO_WEEK_SQL, True),
    "kpi_by_month": (r.kpi_by_month_job, r.KPI_BY_MONTH_SQL, True),
    "kpi_weekend_split": (r.kpi_weekend_split_job, r.KPI_WEEKEND_SPLIT_SQL, True),
    "fact_detail": (r.fact_detail_job, r.FACT_DETAIL_SQL, False),
    "reconcile_counts": (r.reconcile_counts_job, r.RECONCILE_COUNTS_SQL, False),
    "fact_key_gaps": (r.fact_key_gaps_job, r.FACT_KEY_GAPS_SQL, False),
    "recent_raw": (r.recent_raw_job, r.RECENT_RAW_SQL, False),
    "recent_arrivals": (r.recent_arrivals_job, r.RECENT_ARRIVALS_SQL, True),
    "latest_orders": (r.latest_orders_job, r.LATEST_ORDERS_SQL, True),
    "latest_deliveries": (r.latest_deliveries_job, r.LATEST_DELIVERIES_SQL, True),
    "event_counts_by_source": (r.event_counts_by_source_job, r.EVENT_COUNTS_BY_SOURCE_SQL, False),
    "ingest_lag_by_source": (r.ingest_lag_by_source_job, r.INGEST_LAG_BY_SOURCE_SQL, False),
    "orphan_deliveries": (r.orphan_deliveries_job, r.ORPHAN_DELIVERIES_SQL, False),
    "upsert_settings": (r.upsert_settings_job, r.UPSERT_SETTINGS_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, odd_dir):
    import os
    return odd_dir if request.param == "odd" else os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, con, name):
    job, sql, ordered = CASES[name]
    got = job(spark, folder).collect()
    want = con.execute(sql).fetchall()
    if ordered:
        assert norm_rows(got) == norm_rows(want)
    else:
        assert same_multiset(got, want)
