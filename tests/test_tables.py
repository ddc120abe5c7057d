"""Stored tables: versions, write modes and round trips."""

import pytest

from helpers import same_multiset
from parcelstar.operators.kpis import with_key_collation
from parcelstar.operators.monitoring import preview
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import TableStore


def test_write_modes_and_versions(spark):
    store = TableStore(spark, new_run_dir(spark, "test-tables"))
    a = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(3, "c")], "k int, v string")
    assert not store.exists("t")
    assert same_multiset(store.write(a, "t").collect(), a.collect())
    first = store.current_path("t")
    store.write(b, "t", "ignore")
    assert store.current_path("t") == first and store.read("t").count() == 2
    store.write(b, "t", "append")
    assert store.current_path("t") == first and store.read("t").count() == 3
    # Overwriting from the table's own rows: the new version is written before it becomes current.
    store.write(store.read("t").where("k > 1"), "t")
    assert store.current_path("t") != first and sorted(r.k for r in store.read("t").collect()) == [2, 3]
    with pytest.raises(ValueError):
        store.write(a, "t", "merge")


def test_collated_keys_group_case_and_accent_variants(spark):
    # Made-up ids in different spellings of one hub, plus one with a trailing space.
    df = spark.createDataFrame([("HUB_A",), ("hub_a",), ("HÚB_A",), ("HUB_A ",)], "hub_id string")
    assert with_key_collation(df, ["hub_id"]).select("hub_id").distinct().count() == 2


def test_preview_is_bounded_and_ordered(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS g")
    assert [r.id for r in preview(df, ["g", "id"], 3).collect()] == [0, 7, 14]


def test_a_write_that_died_midway_is_skipped_not_reused(spark):
    root = new_run_dir(spark, "test-tables-retry")
    store = TableStore(spark, root)
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    store.write(a, "t")
    # Leave a version folder without _SUCCESS, as a failed job would.
    spark.createDataFrame([(9, "x")], "k int, v string").write.parquet(f"{root}/t/v000002")
    import os
    local = f"{root}/t/v000002"[len("file:"):] if root.startswith("file:") else f"{root}/t/v000002"
    os.remove(os.path.join(local, "_SUCCESS"))
    assert store.read("t").count() == 1  # the uncommitted version is not current
    store.write(a.union(a), "t")
    assert store.current_path("t").endswith("v000003") and store.read("t").count() == 2


def test_retention_removes_only_versions_this_store_wrote(spark):
    root = new_run_dir(spark, "test-tables-retention")
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    TableStore(spark, root).write(a, "t")  # written by another store: never removed
    store = TableStore(spark, root, keep_versions=2)
    for _ in range(4):
        store.write(a, "t")
    import os
    local = f"{root}/t"[len("file:"):] if root.startswith("file:") else f"{root}/t"
    assert sorted(d for d in os.listdir(local) if d.startswith("v")) == ["v000001", "v000004", "v000005"]
    assert store.read("t").count() == 1
