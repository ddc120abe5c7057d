"""Delivery measures and KPIs on hand-made edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import deliveries, empty_dims
from parcelstar.operators import kpis
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.staging import stage_deliveries
from parcelstar.plans.warehouse import Sources, load_star
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import TableStore


def _metrics(spark):
    return delivery_metrics(stage_deliveries(deliveries(spark)))


def test_delay_truncates_and_flag_compares_full_times(spark):
    rows = {r.delivery_id + r.status: r for r in _metrics(spark).collect()}
    assert rows["DEL_1delivered"].delay_minutes == 0 and rows["DEL_1delivered"].is_on_time == 1
    assert rows["DEL_2delivered"].delay_minutes == 0 and rows["DEL_2delivered"].is_on_time == 0
    assert rows["DEL_3failed"].delay_minutes == -1 and rows["DEL_3failed"].is_on_time == 1
    assert rows["DEL_4out_for_delivery"].delay_minutes is None
    assert rows["DEL_4out_for_delivery"].is_on_time == 0
    assert rows["DEL_4out_for_delivery"].total_cost == Decimal("0.00")
    assert rows["DEL_5delivered"].delay_minutes == 15
    assert rows["DEL_6returned"].total_cost == Decimal("52.50")


def test_invalid_rows_are_dropped_and_events_are_not_deduplicated(spark):
    m = _metrics(spark)
    assert m.count() == 7
    assert m.where(F.col("delivery_id") == "DEL_1").count() == 2


def test_overall_kpis(spark):
    r = kpis.kpi_overall(_metrics(spark)).collect()[0]
    assert (r.total_deliveries, r.on_time_deliveries) == (7, 3)
    assert (r.on_time_rate_pct, r.avg_delay_minutes, r.avg_delivery_cost) == (42.86, 2.8, 55.79)


def test_overall_kpis_of_nothing(spark):
    r = kpis.kpi_overall(_metrics(spark).limit(0)).collect()[0]
    assert r.total_deliveries == 0
    assert r.on_time_deliveries is None and r.on_time_rate_pct is None
    assert r.avg_delay_minutes is None and r.avg_delivery_cost is None


def test_hub_kpis_keep_the_null_hub(spark):
    got = {r.hub_id: tuple(r)[1:] for r in kpis.kpi_by_hub(_metrics(spark)).collect()}
    assert got == {
        "HUB_BLR": (3, 66.67, 72.67, 0.0),
        "HUB_MUM": (2, 50.0, 25.0, -1.0),
        "HUB_DEL": (1, 0.0, 52.5, None),
        None: (1, 0.0, 70.01, 15.0),
    }


def test_top_couriers_order_is_total(spark):
    got = [r.courier_id for r in kpis.top_couriers(_metrics(spark), 10).collect()]
    assert got == ["COURIER_1", "COURIER_2", None, "COURIER_3"]


def test_rounding_is_exact_half_away_from_zero(spark):
    # 10,000 costs of 0.01 and 10,001 of 0.00: the true mean 0.0049997... rounds to 0.00.
    rows = ([(Decimal("0.01"),)] * 10000) + ([(Decimal("0.00"),)] * 10001)
    df = spark.createDataFrame(rows, "total_cost decimal(12,2)").select(
        F.lit(0).alias("is_on_time"), F.lit(None).cast("int").alias("delay_minutes"), "total_cost")
    assert kpis.kpi_overall(df).collect()[0].avg_delivery_cost == 0.0


def test_collation_merges_case_and_accents_not_spaces(spark):
    # Made-up hub spellings that differ in case, accent and a trailing space.
    hubs = ["HUB_A", "hub_a", "HÚB_A", "HUB_A "]
    df = spark.createDataFrame([(h, 1, None, Decimal("1.00")) for h in hubs],
                               "hub_id string, is_on_time int, delay_minutes int, total_cost decimal(12,2)")
    assert kpis.kpi_by_hub(df).count() == 4
    got = {r.hub_id: r.total_deliveries for r in kpis.collated_hub_kpis(df).collect()}
    assert got == {"HUB_A": 3, "HUB_A ": 1}


def test_star_kpis_drop_null_keys_and_days_outside_the_calendar(spark):
    hubs, couriers, dates = empty_dims(spark)
    src = Sources(None, deliveries(spark), hubs, couriers, dates)
    t = load_star(src, TableStore(spark, new_run_dir(spark, "test-star")), dt.datetime(2025, 1, 1))
    daily = {r.full_date.day: tuple(r)[1:] for r in kpis.kpi_daily(t["fact_delivery"], t["dim_date"]).collect()}
    assert daily == {28: (4, 3, 75.0, -0.25, 67.0), 30: (2, 0, 0.0, 15.0, 35.01)}
    by_hub = {(r.full_date.day, r.hub_id): tuple(r)[2:] for r in
              kpis.kpi_daily_by_hub(t["fact_delivery"], t["dim_hub"], t["dim_date"]).collect()}
    assert by_hub == {(28, "HUB_BLR"): (3, 2, 66.67, 0.0, 72.67),
                      (28, "HUB_MUM"): (1, 1, 100.0, -1.0, 50.0),
                      (30, "HUB_MUM"): (1, 0, 0.0, None, 0.0)}
    couriers = {r.courier_id for r in kpis.kpi_by_courier(t["fact_delivery"], t["dim_courier"]).collect()}
    assert couriers == {"COURIER_1", "COURIER_2", "COURIER_3"}
    assert t["dim_hub"].count() == 3 and t["dim_courier"].count() == 3
    assert sorted(r.full_date.day for r in t["dim_date"].collect()) == [28, 29, 30, 31]


def test_delay_ignores_the_session_time_zone(spark):
    # 02:30 to 03:10 on a daylight-saving changeover day in New York is 40 minutes of wall time.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 10))],
                                   "promised_drop_utc timestamp_ntz, actual_drop_utc timestamp_ntz")
        from parcelstar.functions.measures import delay_minutes
        assert df.select(delay_minutes()).collect()[0][0] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)



def test_ratio2_matches_exact_decimal_rounding(spark):
    import random

    from parcelstar.functions.measures import ratio2

    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9)) for _ in range(3000)]
    pairs += [(5, 1000), (-5, 1000), (15, 1000), (1, 200), (-1, 200), (0, 7), (10**15, 3)]  # ties and edges
    df = spark.createDataFrame(pairs, "x bigint, y bigint")
    got = df.select("x", "y", ratio2(F.col("x") / F.lit(100).cast("decimal(3,0)"), F.col("y")).alias("r"))
    for row in got.collect():
        # x is in hundredths: round |x| / y half up in integers, then restore the sign.
        q = (2 * abs(row.x) + row.y) // (2 * row.y)
        want = Decimal(q if row.x >= 0 else -q) / 100
        assert row.r == float(want), (row.x, row.y, row.r, want)
