"""Delivery, order, message and upkeep jobs return what DuckDB returns on the same tables."""

import os

import pytest

from helpers import duck, same_multiset
from parcelstar.plans import operations as o

CASES = {
    "delivery_lifecycle": (o.delivery_lifecycle_job, o.DELIVERY_LIFECYCLE_SQL),
    "order_fulfilment": (o.order_fulfilment_job, o.ORDER_FULFILMENT_SQL),
    "hub_backlog": (o.hub_backlog_job, o.HUB_BACKLOG_SQL),
    "stream_overdue_deliveries": (o.stream_overdue_deliveries_job, o.OVERDUE_DELIVERIES_SQL),
    "kpi_by_distance_band": (o.kpi_by_distance_band_job, o.KPI_BY_DISTANCE_BAND_SQL),
    "sku_demand": (o.sku_demand_job, o.SKU_DEMAND_SQL),
    "payload_audit": (o.payload_audit_job, o.PAYLOAD_AUDIT_SQL),
    "refresh_changed_days": (o.refresh_changed_days_job, o.REFRESH_CHANGED_DAYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_root, folder))
    want = duck(os.path.join(data_root, folder)).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    got, want = got.collect(), want.fetchall()
    assert got and same_multiset(got, want)
