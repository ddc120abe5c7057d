"""Whole-warehouse behaviour: idempotent rebuilds, stable keys, idempotent upserts."""

import datetime as dt
import os

from helpers import same_multiset
from parcelstar.operators.settings import upsert_settings
from parcelstar.plans.reports import sources
from parcelstar.plans.warehouse import build_warehouse
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import TableStore, read_input


def test_rebuilds_keep_dimension_keys_and_only_append_mode_grows_facts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    src = sources(spark, folder)
    for mode, factor in (("overwrite", 1), ("append", 2)):
        store = TableStore(spark, new_run_dir(spark, f"test-rerun-{mode}"))
        first = build_warehouse(spark, src, store, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
                                fact_mode=mode, register=False)
        hubs = sorted((r.hub_key, r.hub_id) for r in first["dim_hub"].collect())
        couriers = sorted((r.courier_key, r.courier_id) for r in first["dim_courier"].collect())
        facts = first["fact_delivery"].count()
        second = build_warehouse(spark, src, store, dt.datetime(2025, 2, 2, tzinfo=dt.timezone.utc),
                                 fact_mode=mode, register=False)
        assert sorted((r.hub_key, r.hub_id) for r in second["dim_hub"].collect()) == hubs
        assert sorted((r.courier_key, r.courier_id) for r in second["dim_courier"].collect()) == couriers
        assert second["fact_delivery"].count() == factor * facts
        ids = second["fact_delivery"].select("fact_id")
        assert ids.distinct().count() == ids.count()
        seeded = {(r.hub_key, r.hub_id) for r in read_input(spark, folder, "dim_hub").collect()}
        assert seeded <= set(hubs)


def test_upserting_settings_twice_changes_nothing(spark, data_root):
    settings = read_input(spark, os.path.join(data_root, "sf0.01"), "project_settings")
    updates = spark.createDataFrame([("timezone", "Asia/Kolkata")], "setting_key string, setting_value string")
    once = upsert_settings(settings, updates)
    twice = upsert_settings(once, updates)
    assert same_multiset(once.collect(), twice.collect())
    got = {r.setting_key: r.setting_value for r in once.collect()}
    assert got["timezone"] == "Asia/Kolkata" and len(got) == settings.count()
    new_key = upsert_settings(settings, spark.createDataFrame([("kpi_owner", "ops")], updates.schema))
    assert new_key.count() == settings.count() + 1
