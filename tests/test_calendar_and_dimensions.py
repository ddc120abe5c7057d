"""Calendar attributes, bounds and upserts; dimension keys."""

import datetime as dt

from pyspark.sql import functions as F

from builders import deliveries, empty_dims
from parcelstar.operators import calendar as cal
from parcelstar.operators.calendar import date_bounds
from parcelstar.operators.dimensions import distinct_keys, load_dim_hub
from parcelstar.operators.keys import assign_keys
from parcelstar.operators.staging import stage_deliveries
from parcelstar.plans.warehouse import dimension_values
from parcelstar.schemas import DIM_DATE, DIM_HUB, RAW_DELIVERIES


def test_calendar_attributes_across_iso_year_boundaries(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 2, 29),), (dt.date(2024, 12, 30),)],
                                 "d date")
    got = {r.date_key: (r.iso_year, r.iso_week, r.day_of_week, r.month_name, r.day_name, r.is_weekend)
           for r in cal.build_dim_date(days).collect()}
    assert got == {20210103: (2020, 53, 7, "Jan", "Sun", 1),
                   20240229: (2024, 9, 4, "Feb", "Thu", 0),
                   20241230: (2025, 1, 1, "Dec", "Mon", 0)}


def test_early_drop_before_midnight_ends_the_calendar_early(spark):
    # Promised just after midnight, dropped just before it: the calendar ends on the earlier day.
    row = list(deliveries(spark).first())
    row[10], row[11] = dt.datetime(2025, 1, 1, 0, 5), dt.datetime(2024, 12, 31, 23, 58)
    stg = stage_deliveries(spark.createDataFrame([tuple(row)], RAW_DELIVERIES))
    b = cal.date_bounds(stg).first()
    assert (b.start_dt, b.end_dt) == (dt.date(2025, 1, 1), dt.date(2024, 12, 31))
    assert [r.d for r in cal.date_spine(cal.date_bounds(stg)).collect()] == [dt.date(2025, 1, 1)]


def test_no_promised_times_give_no_calendar(spark):
    stg = stage_deliveries(deliveries(spark)).withColumn("promised_drop_utc", F.lit(None).cast("timestamp_ntz"))
    assert cal.date_spine(cal.date_bounds(stg)).count() == 0


def test_upsert_keeps_stored_columns_but_takes_the_computed_date(spark):
    # A stored row with a wrong date and a lower-case name, and a stored row the new days do not touch.
    existing = spark.createDataFrame([
        (20241228, dt.date(2024, 1, 1), 2024, 52, 2024, 4, 12, "Dec", 28, 6, "sat", 1),
        (20240101, dt.date(2024, 1, 1), 2024, 1, 2024, 1, 1, "Jan", 1, 1, "Mon", 0),
    ], DIM_DATE)
    new = cal.build_dim_date(spark.createDataFrame([(dt.date(2024, 12, 28),), (dt.date(2024, 12, 29),)], "d date"))
    got = {r.date_key: r for r in cal.upsert_dim_date(existing, new).collect()}
    assert set(got) == {20240101, 20241228, 20241229}
    assert got[20241228].full_date == dt.date(2024, 12, 28) and got[20241228].day_name == "sat"
    assert got[20241229].day_name == "Sun"
    assert got[20240101].full_date == dt.date(2024, 1, 1)


def test_new_dimension_keys_follow_code_point_order_and_keep_old_keys(spark):
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    hubs, _, _ = empty_dims(spark)
    first = load_dim_hub(spark.createDataFrame([("HUB_MUM",)], "hub_id string"), hubs, now)
    assert [(r.hub_key, r.hub_id) for r in first.collect()] == [(1, "HUB_MUM")]
    second = load_dim_hub(spark.createDataFrame([("HUB_BLR",), ("HUB_MUM",), ("x ",), ("X",), (None,)],
                                                "hub_id string"), first, now)
    got = sorted((r.hub_key, r.hub_id) for r in second.collect())
    assert got == [(1, "HUB_MUM"), (2, "HUB_BLR"), (3, "X"), (4, "x ")]


def test_assign_keys_is_dense_and_ordered_for_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    want = [(100 + i + 1, i) for i in range(5000)]
    for parts in (1, 3, 16):
        got = assign_keys(df, [F.col("v")], "k", start=100, partitions=parts).collect()
        assert sorted((r.k, r.v) for r in got) == want
    small = assign_keys(df.repartition(7), [F.col("v")], "k", start=100).collect()
    assert sorted((r.k, r.v) for r in small) == want


def test_dimension_schema_is_kept(spark):
    hubs, _, _ = empty_dims(spark)
    grown = load_dim_hub(stage_deliveries(deliveries(spark)), hubs, dt.datetime(2025, 1, 1))
    assert grown.schema.fieldNames() == DIM_HUB.fieldNames()


def test_calendar_attributes_for_seven_years_match_duckdb(spark):
    import duckdb

    bounds = spark.createDataFrame([(dt.date(1995, 1, 1), dt.date(2001, 12, 31))], "start_dt date, end_dt date")
    got = [tuple(r) for r in cal.build_dim_date(cal.date_spine(bounds)).orderBy("date_key").collect()]
    want = duckdb.sql("""
        SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER), CAST(d AS DATE), isoyear(d), week(d), year(d),
               quarter(d), month(d), strftime(d, '%b'), day(d), isodow(d), strftime(d, '%a'),
               CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END
        FROM generate_series(DATE '1995-01-01', DATE '2001-12-31', INTERVAL 1 DAY) AS t(d) ORDER BY 1
    """).fetchall()
    assert len(got) == 2557 and got == [tuple(int(v) if isinstance(v, int) else v for v in r) for r in want]


def test_two_rows_of_one_date_take_two_places(spark):
    days = cal.build_dim_date(spark.createDataFrame([(dt.date(2024, 5, d),) for d in range(1, 14)], "d date"))
    twice = days.where("date_key = 20240501").withColumn("date_key", F.lit(20240401))
    keys = sorted(r.date_key for r in cal.calendar_edges(days.unionByName(twice)).collect())
    assert keys == [20240401, 20240501, 20240502, 20240503, 20240504, 20240509, 20240510, 20240511, 20240512, 20240513]


def test_dimension_values_stand_in_for_the_events(spark):
    stg = stage_deliveries(deliveries(spark))
    values = dimension_values(stg)
    assert date_bounds(values).first() == date_bounds(stg).first()
    for col in ("hub_id", "courier_id"):
        assert sorted(distinct_keys(values, col).collect()) == sorted(distinct_keys(stg, col).collect()) != []
    assert tuple(date_bounds(dimension_values(stg.limit(0))).first()) == (None, None)
