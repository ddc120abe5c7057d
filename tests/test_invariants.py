"""Results do not depend on the session time zone or the shuffle partition count."""

import os

import pytest

from helpers import duck, same_multiset
from parcelstar.plans import reports, runs


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.fixture
def odd_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", old)


CASES = [
    (reports.kpi_daily_job, reports.KPI_DAILY_SQL),
    (reports.dim_date_job, reports.DIM_DATE_SQL),
    (reports.ingest_lag_by_source_job, reports.INGEST_LAG_BY_SOURCE_SQL),
    (runs.ingest_delivery_feed_job, runs.INGEST_DELIVERY_FEED_SQL),
    (runs.ingest_order_feed_job, runs.INGEST_ORDER_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_in_another_session_time_zone(new_york, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    assert same_multiset(job(new_york, folder).collect(), duck(folder).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES[3:], ids=[c[0].__name__ for c in CASES[3:]])
def test_same_results_with_another_partition_count(odd_partitions, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    assert same_multiset(job(odd_partitions, folder).collect(), duck(folder).execute(sql).fetchall())
