"""Keeping stored tables in shape: changed days, merged files, merged ids, overdue lists, on small made-up events."""

import datetime as dt
import os

import pytest

from builders import deliveries, delivery, empty_dims, order, orders, ts
from parcelstar.operators.deliveries import delivery_lifecycle, hub_backlog, order_fulfilment
from parcelstar.operators.payloads import compared, payload_audit, sku_demand
from parcelstar.plans.landing import delivery_log, land_delivery_batch, land_order_batch, order_log, quarantine_log
from parcelstar.plans.operations import compact_raw_logs_job, merge_id_variants, merge_id_variants_job
from parcelstar.plans.refresh import day_facts, refresh_changed_days
from parcelstar.plans.warehouse import Sources, load_star
from parcelstar.schemas import DELIVERY_FEED, DIM_HUB, ORDER_FEED, RAW_DELIVERIES
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import TableStore
from parcelstar.streaming.overdue import overdue_deliveries, stream_open_deliveries

COSTS = (1, None, 2)


def on_day(rid, day, late=False, hub="HUB_A"):
    """A made-up drop promised on that day."""
    return delivery(rid, f"DEL_{rid}", "C_1", hub, "delivered", day and ts(day, 10, 0), day and ts(day, 10, 5 if late else 0), COSTS)


def star(spark, rows):
    return Sources(None, deliveries(spark, rows), *empty_dims(spark))


# ------------------------------------------------------------- changed days


def test_refresh_changes_only_days_that_gain_facts(spark):
    store = TableStore(spark, new_run_dir(spark, "test"))
    first = [on_day(1, 1), on_day(2, 1, late=True), on_day(3, 2), on_day(4, None)]
    later = [on_day(5, 1, late=True), on_day(6, 3, hub="HUB_B"), on_day(7, None)]
    refresh_changed_days(star(spark, first), store)
    untouched = set(day_facts(store).read_days([20241202]).inputFiles())
    got = refresh_changed_days(star(spark, later + first[:1]), store)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (20241201, 2, 3, 50.0, 33.33), (20241203, 0, 1, None, 100.0), (None, 1, 2, 0.0, 0.0)], key=str)
    facts = day_facts(store)
    assert set(facts.read_days([20241202]).inputFiles()) == untouched
    assert sorted(r.fact_id for r in facts.read().collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert refresh_changed_days(star(spark, first + later), store).collect() == []  # running again changes nothing

    whole = load_star(star(spark, first + later), TableStore(spark, new_run_dir(spark, "test")))["fact_delivery"]
    assert sorted(map(str, facts.read().drop("created_at").collect())) == sorted(map(str, whole.drop("created_at").collect()))


def test_a_refresh_that_stops_halfway_changes_nothing(spark, monkeypatch):
    store = TableStore(spark, new_run_dir(spark, "test"))
    refresh_changed_days(star(spark, [on_day(1, 1)]), store)
    write = TableStore.write

    def stop(self, df, name, *args, **kwargs):
        if name.endswith("_days"):
            raise RuntimeError("stopped")
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stop)
    with pytest.raises(RuntimeError):
        refresh_changed_days(star(spark, [on_day(2, 1)]), store)
    assert [r.fact_id for r in day_facts(store).read().collect()] == [1]
    monkeypatch.undo()
    assert [r.facts_after for r in refresh_changed_days(star(spark, [on_day(2, 1)]), store).collect()] == [2]


# ------------------------------------------------------------- merged files


def feed_row(schema, n, **values):
    """A made-up feed row: what the log needs, and ``values``."""
    at = dt.datetime(2025, 1, 1, 0, n)
    row = {"batch_id": n, "arrival_ts": at, "src_system": "test", "event_type": "create", "event_ts_utc": at, "order_id": f"O{n}",
           "delivery_id": f"D{n}", "payload_json": "{}"} | values
    return tuple(row.get(f.name) for f in schema)


@pytest.mark.parametrize("kind", ["deliveries", "orders"])
def test_merged_logs_keep_every_row_once(spark, monkeypatch, kind):
    open_log, land, schema = ((delivery_log, land_delivery_batch, DELIVERY_FEED) if kind == "deliveries"
                              else (order_log, land_order_batch, ORDER_FEED))
    root = new_run_dir(spark, "test")
    log, rejects = open_log(spark, [], root), quarantine_log(spark, root, kind)
    put = lambda n: land(spark.createDataFrame([feed_row(schema, n)], schema), log, rejects)
    rows = lambda: sorted(map(str, log.read().collect()))
    for n in range(4):
        put(n)
    before, files = rows(), log.files()

    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        log.merge_files()
    assert rows() == before  # a stop halfway changes nothing
    monkeypatch.setattr(TableStore, "write", write)

    reader = log.read()
    assert log.merge_files() and not log.merge_files()
    assert rows() == before == sorted(map(str, reader.collect())) and log.files() == 1 < files
    put(4)
    put(4)  # sent again: a delivery's key is known, an order event lands anew
    assert log.read().count() == (5 if kind == "deliveries" else 6)
    ids = [r[0] for r in log.read().collect()]
    assert len(set(ids)) == len(ids)
    land(spark.createDataFrame([feed_row(schema, 0)], schema), log, rejects, batch=0)  # a merged batch run again
    assert sorted(r[0] for r in log.read().collect()) == sorted(ids)
    assert log.merge_files() and log.files() == 1 and log.read().count() == len(ids)


def test_long_histories_are_not_written_again_for_a_few_events(spark):
    root = new_run_dir(spark, "test")
    spark.createDataFrame([on_day(i, 1) for i in range(1, 2000)], RAW_DELIVERIES).coalesce(1).write.parquet(f"{root}/history")
    log = delivery_log(spark, [f"{root}/history"], root)
    for n in range(2):
        land_delivery_batch(spark.createDataFrame([feed_row(DELIVERY_FEED, n)], DELIVERY_FEED), log, quarantine_log(spark, root, "deliveries"))
    assert log.merge_files(file_bytes=20_000)
    assert any("/history/" in f for f in log.read().inputFiles()) and log.files() == 2 and log.read().count() == 2001


def test_streams_go_on_after_their_logs_are_merged(spark, data_root):
    got = {r.log: r for r in compact_raw_logs_job(spark, os.path.join(data_root, "sf0.001")).collect()}
    for name in ("orders", "deliveries"):
        assert got[name].files_after == 1 < got[name].files_before
    from parcelstar.plans.runs import ingest_delivery_feed_job, ingest_order_feed_job
    for name, land in (("orders", ingest_order_feed_job), ("deliveries", ingest_delivery_feed_job)):
        landed = land(spark, os.path.join(data_root, "sf0.001")).count()
        base = spark.read.parquet(os.path.join(data_root, "sf0.001", f"raw_{name}.parquet")).count()
        assert got[name].row_count == base + landed


# ------------------------------------------------------------- merged ids


def test_facts_move_to_the_smallest_key_of_an_id(spark):
    old = dt.datetime(2024, 1, 1)
    hubs = spark.createDataFrame([(9, "hub_a", None, 1, old), (3, "HUB_A", "A", 1, old), (4, "HÚB_A", None, 1, old), (5, "HUB_A ", None, 1, old),
                                  (6, "HUB_B", None, 1, old)], DIM_HUB)
    store = TableStore(spark, new_run_dir(spark, "test"))
    rows = [on_day(i + 1, 1, hub=h) for i, h in enumerate(["hub_a", "hub_a", "HUB_A", "HUB_A ", "HUB_B", None])]
    src = Sources(None, deliveries(spark, rows), hubs, *empty_dims(spark)[1:])
    tables = load_star(src, store, dimensions=("dim_hub", "dim_courier"))
    assert sorted(map(tuple, merge_id_variants(tables, store).collect())) == [("hub", "HÚB_A", "HUB_A", 0), ("hub", "hub_a", "HUB_A", 2)]
    assert [r.hub_key for r in store.read("fact_delivery").orderBy("fact_id").collect()] == [3, 3, 3, 5, 6, None]
    assert {r.hub_key: r.is_active for r in store.read("dim_hub").collect()} == {9: 0, 3: 1, 4: 0, 5: 1, 6: 1}
    again = merge_id_variants({n: store.read(n) for n in tables}, store)
    assert sum(r.facts_moved for r in again.collect()) == 0


def test_moved_facts_are_the_events_with_that_id(spark, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "raw_deliveries.parquet")).where("is_valid = 1")
    counts = {n: {r[0]: r[1] for r in events.groupBy(f"{n}_id").count().collect()} for n in ("hub", "courier")}
    got = merge_id_variants_job(spark, odd_dir).collect()
    assert got and all(r.facts_moved == counts[r.dimension].get(r.old_id, 0) for r in got)


# ------------------------------------------------ whole deliveries and orders


def event(rid, did, kind, at, promised=None, actual=None, hub=None, status=None, costs=(None, None, None)):
    return delivery(rid, did, None, hub, status, promised, actual, costs, event_type=kind, event_ts=at)


#: One delivery assigned, tried, changed hub in a tie and dropped; one open; one closed by its costs alone.
EVENTS = [
    event(3, "DEL_1", "drop", ts(1, 12, 0), actual=ts(1, 12, 0), status="Delivered", costs=(5, 1, None)),
    event(1, "DEL_1", "assign", ts(1, 9, 30), promised=ts(1, 11, 0), hub="HUB_B"),
    event(2, "DEL_1", "pickup", ts(1, 9, 30), hub="HUB_A", status="moving", costs=(7, None, 1)),
    event(4, "DEL_2", "assign", ts(1, 10, 0), promised=ts(1, 10, 30), hub="HUB_A"),
    event(5, "DEL_3", "assign", ts(1, 10, 0)),
    event(6, "DEL_3", "cost_posted", ts(1, 10, 59, 59)),
]


def test_a_delivery_has_the_latest_known_value_of_each_column(spark):
    row = delivery_lifecycle(deliveries(spark, EVENTS)).where("delivery_id = 'DEL_1'").first().asDict()
    assert row == row | {"hub_id": "HUB_A", "status": "Delivered", "assigned_utc": ts(1, 9, 30), "picked_up_utc": ts(1, 9, 30),
                         "drop_attempts": 1, "delay_minutes": 60, "is_on_time": 0, "currency": "INR"}
    assert float(row["total_cost"]) == 5 + 1 + 1


def test_backlog_counts_what_is_open_at_the_end_of_each_hour(spark):
    got = sorted(map(tuple, hub_backlog(deliveries(spark, EVENTS)).collect()), key=str)
    assert got == sorted([("HUB_A", ts(1, 9, 0), 1, 0, 1), ("HUB_A", ts(1, 10, 0), 1, 0, 2), ("HUB_A", ts(1, 12, 0), 0, 1, 1),
                          (None, ts(1, 10, 0), 1, 1, 0)], key=str)


def test_orders_are_followed_to_the_door(spark):
    rows = [order(1, "ORD_1", "create", ts(1, 11, 30), None), order(2, "ORD_1", "cancel", ts(1, 11, 30), None), order(3, "ORD_9", "create", ts(1, 9, 0), None)]
    got = order_fulfilment(orders(spark, rows), delivery_lifecycle(deliveries(spark, EVENTS))).orderBy("order_id").collect()
    assert [(r.order_id, r.last_event, r.deliveries, r.minutes_to_door, r.eta_kept, float(r.delivery_cost)) for r in got] == [
        ("ORD_1", "cancel", 1, 30, 1, 7.0), ("ORD_9", "create", 0, None, 0, 0.0)]


def test_overdue_list_is_the_same_however_events_come_in(spark):
    """Also after a stop: each run takes in one more file and goes on from the last."""
    store, root = TableStore(spark, new_run_dir(spark, "test")), new_run_dir(spark, "test")
    lists = []
    for i, part in enumerate((EVENTS[3:], EVENTS[:1], EVENTS[1:3])):
        deliveries(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/events")
        stream_open_deliveries(spark, f"{root}/events", store, f"{root}/progress").awaitTermination()
        lists.append([(r.delivery_id, r.hub_id, r.minutes_overdue) for r in overdue_deliveries(store).collect()])
    assert lists == [[("DEL_2", "HUB_A", 29)], [("DEL_2", "HUB_A", 90)], [("DEL_2", "HUB_A", 90)]]


# ------------------------------------------------------------- messages


def message(rid, order_id, payload):
    """A made-up order event with that message."""
    row = list(order(rid, order_id, "create", ts(1, 1, rid), "card"))
    row[11] = payload
    return tuple(row)


def test_demand_counts_the_items_of_the_latest_list(spark):
    rows = [
        message(1, "O1", '{"items":[{"sku":"old","qty":9}]}'),
        message(2, "O1", '{"items":[{"sku":"a","qty":2},{"sku":"a","qty":1},{"sku":"b","qty":2.0},{"sku":5,"qty":1},7,null,{"qty":1}]}'),
        message(3, "O1", '{"note":"no list"}'), message(4, "O1", '{"items":"[{}]"}'), message(5, "O1", "[1]"),
        message(6, "O2", '{"items":[{"sku":"gone"}]}'), message(7, "O2", '{"items":[]}'),
        message(8, "O3", '{"items":[],"items":[{"sku":"x","sku":"a","qty":"3"},{"sku":"A","qty":4,"more":{"k":1,"k":2}}]}'),
        message(9, "O3", '{"items":[{"sku":"x"}],"items":5}'),
    ]
    assert sorted(map(tuple, sku_demand(orders(spark, rows)).collect())) == [("A", 1, 4), ("a", 2, 3), ("b", 1, 0)]


def test_audit_tells_missing_from_differing_values(spark):
    rows = [
        message(1, "O1", '{"order_id":"O1","order_value":10,"promised_eta_min":30.0,"customer_id":null,"store_id":1}'),
        message(2, "O2", '{"order_id":"x","order_id":"O2","order_value":"10.00","Customer_id":"CUST_1","payment_method":{"a":1,"a":2}}'),
        message(3, "O3", '["order_id"]'),
    ]
    got = {r.column_name: (r.checked, r.missing, r.differing) for r in payload_audit(compared("orders", orders(spark, rows))).collect()}
    assert got == {"order_id": (2, 0, 0), "order_value": (2, 0, 1), "promised_eta_min": (1, 0, 0), "customer_id": (1, 0, 1), "store_id": (1, 0, 1),
                   "payment_method": (1, 0, 1)}
    unset = [(*r[:8], None, *r[9:]) for r in rows]
    assert [tuple(r) for r in payload_audit(compared("orders", orders(spark, unset))).where("column_name = 'order_value'").collect()] == [
        ("orders", "test", "order_value", 2, 2, 0)]
