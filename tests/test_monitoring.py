"""Monitoring reports on hand-made rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from builders import EDGE_DELIVERIES, deliveries, order, orders, ts
from parcelstar.operators import kpis, monitoring
from parcelstar.operators.facts import fact_key_gaps
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.staging import stage_deliveries


def arriving(row, at):
    """The event with another time of arrival (IST)."""
    return (*row[:4], at, *row[5:])


def of_currency(row, currency):
    return (*row[:-4], currency, *row[-3:])


# Events of 06:00 UTC, which is 11:30 IST: one second, exactly a day and two days late.
LATE_ORDERS = [
    arriving(order(1, "ORD_1", "create", ts(28, 6, 0), "upi"), ts(28, 11, 30, 1)),
    arriving(order(2, "ORD_2", "create", ts(28, 6, 0), "upi"), ts(29, 11, 30)),
    arriving(order(3, "ORD_3", "cancel", ts(28, 6, 0), "upi", valid=0), ts(30, 11, 30)),
]


def test_lag_is_measured_in_utc(spark):
    got = monitoring.ingest_lag_by_source(orders(spark, LATE_ORDERS), deliveries(spark, [])).collect()
    assert [tuple(r)[:5] for r in got] == [("orders", "test", 3, 1000, 172_800_000)]
    assert round(got[0].avg_lag_ms, 2) == 86_400_333.33


def test_an_event_a_day_old_is_not_late_yet(spark):
    early = arriving(EDGE_DELIVERIES[0], ts(28, 0, 0))
    got = monitoring.late_arrivals_by_source(orders(spark, LATE_ORDERS), deliveries(spark, [early])).collect()
    assert sorted(map(tuple, got)) == [("deliveries", "test", 1, 0, 0.0), ("orders", "test", 3, 1, 33.33)]


def test_event_counts_include_invalid_rows(spark):
    got = monitoring.event_counts_by_source(orders(spark, LATE_ORDERS), deliveries(spark)).collect()
    assert sorted(map(tuple, got)) == [
        ("deliveries", "test", "cost_posted", 1, 1), ("deliveries", "test", "drop", 0, 1), ("deliveries", "test", "drop", 1, 6),
        ("orders", "test", "cancel", 0, 1), ("orders", "test", "create", 1, 2)]


def test_orders_without_a_valid_event_leave_orphans(spark):
    got = monitoring.orphan_deliveries(deliveries(spark), orders(spark, LATE_ORDERS[1:])).collect()
    assert sorted(map(tuple, got)) == [("ORD_1", 2, 1), ("ORD_3", 1, 1), ("ORD_4", 1, 1), ("ORD_5", 1, 1), ("ORD_6", 1, 1)]


def test_newest_arrivals_and_latest_rows(spark):
    same_time = arriving(EDGE_DELIVERIES[4], ts(30, 11, 30))
    raw, sent = orders(spark, LATE_ORDERS), deliveries(spark, [same_time, EDGE_DELIVERIES[6]])
    feed = monitoring.recent_raw(raw, sent)
    assert [(r.table_name, r.raw_id) for r in monitoring.recent_arrivals(feed, 3).collect()] == [("deliveries", 5), ("orders", 3), ("orders", 2)]
    assert [r.raw_order_id for r in monitoring.latest_rows(raw, "raw_order_id", 2, ["raw_order_id"]).collect()] == [3, 2]
    assert [tuple(r) for r in monitoring.latest_rows(sent, "raw_delivery_id", 1, ["delivery_id", "is_valid"]).collect()] == [("DEL_7", 0)]


def test_kpis_by_status(spark):
    got = kpis.kpi_by_status(delivery_metrics(stage_deliveries(deliveries(spark)))).collect()
    assert [tuple(r[c] for c in ("status", "total_deliveries", "on_time_rate_pct", "avg_delay_minutes", "avg_delivery_cost")) for r in got] == [
        ("delivered", 4, 50.0, 3.75, 72.0), ("failed", 1, 100.0, -1.0, 50.0), ("out_for_delivery", 1, 0.0, None, 0.0), ("returned", 1, 0.0, None, 52.5)]


def test_costs_of_currencies_are_not_mixed(spark):
    rows = list(EDGE_DELIVERIES)
    rows[2], rows[5] = of_currency(rows[2], "EUR"), of_currency(rows[5], None)
    got = kpis.cost_by_currency(delivery_metrics(stage_deliveries(deliveries(spark, rows)))).collect()
    assert [tuple(r) for r in got] == [
        ("INR", 5, Decimal("288.01"), 57.6), (None, 1, Decimal("52.50"), 52.5), ("EUR", 1, Decimal("50.00"), 50.0)]


def test_facts_that_star_joins_lose(spark):
    fact = spark.createDataFrame([(1, 1, 20241228), (None, 1, 20241228), (1, None, None), (None, None, 20250101)],
                                 "hub_key int, courier_key int, date_key int")
    dates = spark.createDataFrame([(20241228, dt.date(2024, 12, 28))], "date_key int, full_date date")
    assert fact_key_gaps(fact, dates).first().asDict() == {
        "fact_rows": 4, "null_hub_key": 2, "null_courier_key": 2, "null_date_key": 1, "date_key_missing": 1}
