"""Physical plans: pushdown, pruning, broadcast joins, map-side aggregation, no Python."""

import contextlib
import datetime as dt
import io

from parcelstar.operators import kpis
from parcelstar.operators.facts import build_fact
from parcelstar.operators.ingest import landed_keys
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.staging import stage_deliveries, stage_orders
from parcelstar.sources.tables import read_input


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def no_python(p):
    return not any(s in p for s in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_staging_pushes_the_validity_filter_and_skips_the_payload(spark, sf001):
    p = plan(stage_deliveries(read_input(spark, sf001, "raw_deliveries")))
    assert "PushedFilters: [IsNotNull(is_valid), EqualTo(is_valid,1)]" in p
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "payload_json" not in read_schema and "src_system" not in read_schema


def test_hub_kpis_aggregate_map_side_in_codegen(spark, sf001):
    df = kpis.kpi_by_hub(delivery_metrics(stage_deliveries(read_input(spark, sf001, "raw_deliveries"))))
    p = plan(df)
    assert "partial_count(1)" in p and "hashpartitioning(hub_id" in p and no_python(p)
    df.collect()  # adaptive execution shows the final plan, with code-generated stages, once run
    final = plan(df, "simple")
    assert "*(1) HashAggregate" in final and "*(1) Filter" in final
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "payload_json" not in read_schema


def test_order_staging_reads_only_what_it_needs(spark, sf001):
    p = plan(stage_orders(read_input(spark, sf001, "raw_orders")))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "payload_json" not in read_schema and no_python(p)


def test_fact_load_broadcasts_both_dimensions(spark, sf001):
    stg = stage_deliveries(read_input(spark, sf001, "raw_deliveries"))
    p = plan(build_fact(stg, read_input(spark, sf001, "dim_hub"), read_input(spark, sf001, "dim_courier"),
                        dt.datetime(2025, 1, 1)))
    tree = p.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter BuildRight") == 2
    assert "SortMergeJoin" not in p and no_python(p)


def test_history_is_filtered_by_broadcast_feed_keys(spark, sf001):
    feed = read_input(spark, sf001, "delivery_feed").select("delivery_id", "event_ts_utc", "event_type")
    p = plan(landed_keys(read_input(spark, sf001, "raw_deliveries"), feed,
                         ["delivery_id", "event_ts_utc", "event_type"]))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_key_check_prunes_history_months_the_feed_does_not_touch(spark, sf001):
    from parcelstar.functions.checks import DELIVERY_CONTRACT
    from parcelstar.operators.ingest import DELIVERY_KEY, checked_rows, normalized_deliveries
    from parcelstar.plans.landing import EVENT_MONTH, delivery_log, event_month
    from parcelstar.session import new_run_dir

    log = delivery_log(spark, [], new_run_dir(spark, "test-pruning"))
    log.write_batch(read_input(spark, sf001, "raw_deliveries"), 0)
    passing = normalized_deliveries(checked_rows(read_input(spark, sf001, "delivery_feed"), DELIVERY_CONTRACT))
    keys = landed_keys(log.read(with_layout=True), passing, DELIVERY_KEY, (EVENT_MONTH, event_month()))
    assert "dynamicpruning" in plan(keys, "simple")
    assert keys.count() == landed_keys(log.read(), passing, DELIVERY_KEY).count()


def test_relaid_history_is_pruned_too_and_lands_the_same(spark, sf001):
    import os

    from helpers import same_multiset
    from parcelstar.plans.landing import delivery_log, land_delivery_batch, quarantine_log
    from parcelstar.session import new_run_dir
    from parcelstar.sources.logs import relayout_history

    base = [os.path.join(sf001, "raw_deliveries.parquet")]
    feed = read_input(spark, sf001, "delivery_feed")
    plain_root, laid_root = new_run_dir(spark, "test-plain"), new_run_dir(spark, "test-laid")
    plain = land_delivery_batch(feed, delivery_log(spark, base, plain_root), quarantine_log(spark, plain_root, "d"))
    laid_log = relayout_history(delivery_log(spark, base, laid_root), f"{laid_root}/history")
    assert laid_log.read().count() == read_input(spark, sf001, "raw_deliveries").count()
    laid = land_delivery_batch(feed, laid_log, quarantine_log(spark, laid_root, "d"))
    assert same_multiset(laid.collect(), plain.collect())
    from parcelstar.functions.checks import DELIVERY_CONTRACT
    from parcelstar.operators.ingest import DELIVERY_KEY, checked_rows, normalized_deliveries
    from parcelstar.plans.landing import EVENT_MONTH, event_month

    # The feed rows as landing checks them: only rows that pass the schema rules.
    passing = normalized_deliveries(checked_rows(feed, DELIVERY_CONTRACT))
    keys = landed_keys(laid_log.read(with_layout=True), passing, DELIVERY_KEY, (EVENT_MONTH, event_month()))
    scans = [line for line in plan(keys, "formatted").split("\n\n") if line.startswith("(") and "Scan parquet" in line]
    history_scan = [scan for scan in scans if "event_month" in scan.split("ReadSchema")[0]]
    assert history_scan and "dynamicpruning" in history_scan[0]


def test_daily_kpis_build_no_hub_or_courier_and_join_sums(spark, sf001, monkeypatch):
    from parcelstar.plans import reports
    from parcelstar.sources.tables import TableStore

    stored, write = [], TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, df, name, *a, **k: stored.append(name) or write(self, df, name, *a, **k))
    tree = plan(reports.kpi_daily_job(spark, sf001), "simple")
    assert stored == ["dim_date"]
    assert tree.index("Join") < tree.rindex("HashAggregate")  # an aggregate lies below the join
    assert tree.count("raw_deliveries.parquet") <= 1


def test_landing_never_orders_by_payloads(spark, sf001):
    from parcelstar.operators.ingest import _arrival_order, checked_rows, normalized_orders, row_digest
    from parcelstar.functions.checks import ORDER_CONTRACT

    rows = normalized_orders(checked_rows(read_input(spark, sf001, "order_feed"), ORDER_CONTRACT))
    order = _arrival_order(rows.withColumn("_digest", row_digest(rows.columns)), ["arrival_ts", "batch_id"])
    assert "payload_json" not in order and order[-1] == "_digest"


def test_only_digests_of_the_batch_months_are_read_back(spark, sf001):
    from parcelstar.plans.landing import seen_feed_log, unseen_rows
    from parcelstar.session import new_run_dir

    feed = read_input(spark, sf001, "order_feed")
    seen = seen_feed_log(spark, new_run_dir(spark, "test-seen"))
    first = feed.where("batch_id < 12")
    seen.write_batch(unseen_rows(first, seen, 0), 0)
    rest = unseen_rows(feed, seen, 1)
    assert rest.count() == feed.distinct().count() - first.distinct().count()
    filters = [line for line in plan(rest).splitlines() if "PartitionFilters" in line]
    assert any("event_month" in line for line in filters)
