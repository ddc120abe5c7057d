"""Landing feeds: schema rules, rounding, key deduplication and storage ids."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from parcelstar.operators import ingest
from parcelstar.schemas import DELIVERY_FEED, RAW_DELIVERIES

ARRIVAL = dt.datetime(2025, 2, 1, 2, 0)


def feed_row(delivery_id, arrival_s=0, batch=0, event_ts=dt.datetime(2025, 1, 31, 10, 0), event_type="drop",
             order_id="ORD_1", payload='{"a": 1}', base=10.0, status="delivered", is_valid=None):
    return (batch, ARRIVAL + dt.timedelta(seconds=arrival_s), "test", event_type, event_ts, order_id,
            delivery_id, "COURIER_1", "HUB_1", status, event_ts, event_ts, 1.5, base, 1.0, 0.5, "INR",
            payload, is_valid, None)


def history(spark, keys=()):
    rows = [(i + 100, "test", t, ts, ts, "ORD_0", d, None, None, None, None, None, None, None, None, None,
             None, "{}", 1, None) for i, (d, ts, t) in enumerate(keys)]
    return spark.createDataFrame(rows, RAW_DELIVERIES)


def test_each_broken_rule_is_reported(spark):
    # Made-up bad rows: missing order, over-long id, truncated and trailing-text JSON, single
    # quotes, a cost too large for decimal(12,2), an over-long status and a valid row.
    rows = [
        feed_row("DEL_1", order_id=None),
        feed_row("D" * 65),
        feed_row("DEL_3", payload='{"a": 1'),
        feed_row("DEL_4", payload='{"a": 1} trailing'),
        feed_row("DEL_5", payload="{'a': 1}"),
        feed_row("DEL_6", base=12345678901.0),
        feed_row("DEL_7", status="s" * 33),
        feed_row("DEL_8"),
    ]
    feed = spark.createDataFrame(rows, DELIVERY_FEED)
    orders = spark.createDataFrame([], "batch_id bigint, arrival_ts timestamp_ntz, src_system string, "
                                       "event_type string, event_ts_utc timestamp_ntz, order_id string, "
                                       "customer_id string, store_id string, order_value double, "
                                       "payment_method string, promised_eta_min int, payload_json string, "
                                       "is_valid int, validation_notes string")
    got = {(r.delivery_id, r.reason) for r in ingest.contract_rejects(feed, orders).collect()}
    assert got == {("DEL_1", "null:order_id"), ("D" * 65, "length:delivery_id"),
                   ("DEL_3", "json:payload_json"), ("DEL_4", "json:payload_json"),
                   ("DEL_5", "json:payload_json"), ("DEL_6", "range:base_cost"),
                   ("DEL_7", "length:status")}


def test_accepted_and_rejected_rows_partition_the_feed(spark):
    rows = [feed_row(f"DEL_{i}", arrival_s=i) for i in range(20)] + [feed_row("DEL_X", order_id=None)]
    rows += rows[:5]  # a batch delivered twice, row for row
    landing = ingest.land_deliveries(spark.createDataFrame(rows, DELIVERY_FEED), history(spark))
    assert landing.accepted.count() == 20
    assert landing.rejects.count() == 1


def test_times_and_money_are_rounded_as_stored(spark):
    row = feed_row("DEL_1", event_ts=dt.datetime(2024, 1, 1, 20, 0, 0, 123500), base=12.345)
    row = (row[0], dt.datetime(2024, 1, 1, 20, 0, 0, 123500)) + row[2:]
    got = ingest.land_deliveries(spark.createDataFrame([row], DELIVERY_FEED), history(spark)).accepted.first()
    assert got.event_ts_utc == dt.datetime(2024, 1, 1, 20, 0, 0, 124000)
    assert got.ingest_ts_ist == dt.datetime(2024, 1, 2, 1, 30, 0, 124000)
    assert got.base_cost == Decimal("12.35") and got.is_valid == 1


def test_a_key_lands_once_first_arrival_wins_and_history_wins_over_all(spark):
    t = dt.datetime(2025, 1, 31, 10, 0)
    rows = [feed_row("DEL_A", arrival_s=5, base=1.0), feed_row("DEL_A", arrival_s=1, base=2.0),
            feed_row("DEL_B", arrival_s=2), feed_row("DEL_C", arrival_s=3)]
    landing = ingest.land_deliveries(spark.createDataFrame(rows, DELIVERY_FEED),
                                     history(spark, [("DEL_B", t, "drop")]))
    acc = {r.delivery_id: r for r in landing.accepted.collect()}
    assert set(acc) == {"DEL_A", "DEL_C"}
    assert acc["DEL_A"].base_cost == Decimal("2.00")
    assert {(r.delivery_id, r.reason) for r in landing.rejects.collect()} == {
        ("DEL_A", "duplicate:feed"), ("DEL_B", "duplicate:history")}


def test_new_ids_are_above_history_and_follow_arrival(spark):
    rows = [feed_row(f"DEL_{i}", arrival_s=100 - i) for i in range(10)]
    acc = ingest.land_deliveries(spark.createDataFrame(rows, DELIVERY_FEED),
                                 history(spark, [("DEL_Z", dt.datetime(2024, 1, 1), "drop")])).accepted
    got = sorted((r.raw_delivery_id, r.ingest_ts_ist) for r in acc.collect())
    assert [g[0] for g in got] == list(range(101, 111))
    assert [g[1] for g in got] == sorted(g[1] for g in got)


def test_key_verdicts_round_the_key_time(spark):
    t = dt.datetime(2025, 1, 31, 10, 0, 0, 999600)
    rows = [feed_row("DEL_A", arrival_s=1, event_ts=t), feed_row("DEL_A", arrival_s=2, event_ts=t, base=3.0)]
    got = sorted((r.arrival_ts, r.verdict, r.event_ts_utc) for r in
                 ingest.delivery_key_verdicts(spark.createDataFrame(rows, DELIVERY_FEED), history(spark)).collect())
    assert [g[1] for g in got] == ["accepted", "feed"]
    assert got[0][2] == dt.datetime(2025, 1, 31, 10, 0, 1)


def test_check_contract_splits_every_row_once(spark):
    from parcelstar.functions.checks import DELIVERY_CONTRACT

    rows = [feed_row(f"DEL_{i}", arrival_s=i) for i in range(6)] + [feed_row("DEL_X", payload="{")]
    feed = spark.createDataFrame(rows, DELIVERY_FEED)
    accepted, rejected = ingest.check_contract(feed, DELIVERY_CONTRACT)
    assert accepted.count() == 6 and accepted.columns == feed.columns
    assert [list(r.reasons) for r in rejected.collect()] == [["json:payload_json"]]


def test_reject_duplicates_keeps_first_arrival_of_new_keys(spark):
    t = dt.datetime(2025, 1, 31, 10, 0)
    # A hot key: most of the batch repeats one key; exactly one of its rows may land.
    rows = [feed_row("DEL_HOT", arrival_s=100 - i, base=float(i)) for i in range(30)]
    rows += [feed_row("DEL_OLD", arrival_s=1), feed_row("DEL_NEW", arrival_s=2)]
    batch = spark.createDataFrame(rows, DELIVERY_FEED)
    order = ["arrival_ts", "batch_id", "base_cost"]
    accepted, rejected = ingest.reject_duplicates(batch, history(spark, [("DEL_OLD", t, "drop")]),
                                                  ingest.DELIVERY_KEY, order)
    got = {r.delivery_id: r.base_cost for r in accepted.collect()}
    assert got == {"DEL_HOT": 29.0, "DEL_NEW": 10.0}
    assert sorted(r.verdict for r in rejected.collect()) == ["feed"] * 29 + ["history"]


JSON_CASES = [
    '[1,]', '{"a":1,}', '01', '1.', '.5', '-', '"\\x"', '"a\tb"', 'true false', '  {}  ', '{}\n',
    '{"a":"\\ud800"}', '1e400', '-0', '1E+2', '[[[[[]]]]]', '{"a":[1,2,{"b":null}]}', 'nul', '[1 2]',
    '{"a" 1}', '{a:1}', '"\\u00e9"', '"é"', '[]', '{}', '""', ' ', '\n', '[1]]', '{"a":1}}',
    '{"a":1} {"b":2}', '/*c*/1', '1 // c', "'a'", '[NaN]', 'Infinity', '-Infinity', '0x10',
    '1.5e-3', '[true,false,null]', '"\\/"', '"\\b\\f\\n\\r\\t"', '{"":1}', '123456789012345678901234567890',
    '{"a":1,"a":2}', '[{"a":{"b":1,"b":2}}]',
]


def _strict_json(text):
    def no_constants(name):
        raise ValueError(name)
    try:
        json.loads(text, parse_constant=no_constants)
        return True
    except ValueError:
        return False


def test_json_validity_agrees_with_a_strict_parser(spark):
    from parcelstar.functions.checks import is_valid_json

    df = spark.createDataFrame([(c,) for c in JSON_CASES] + [(None,)], "j string")
    got = {r.j: r.v for r in df.select("j", is_valid_json(F.col("j")).alias("v")).collect()}
    assert got.pop(None) is None
    assert got == {c: _strict_json(c) for c in JSON_CASES}


def test_key_verdicts_match_brute_force_on_random_feeds(spark):
    import random

    t0 = dt.datetime(2025, 1, 31, 10, 0)
    for seed in range(3):
        rng = random.Random(seed)
        rows = []
        for _ in range(60):
            key = rng.choice(["DEL_A", "DEL_B", "DEL_C", "DEL_D"])
            rows.append(feed_row(key, arrival_s=rng.randint(0, 5), batch=rng.randint(0, 2),
                                 event_ts=t0 + dt.timedelta(seconds=rng.choice([0, 0, 1])),
                                 base=rng.choice([1.0, 2.0, None])))
        rows += rows[:10]  # rows repeated in every column count once
        landed = {("DEL_D", t0, "drop")}
        feed = spark.createDataFrame(rows, DELIVERY_FEED)
        got = ingest.delivery_key_verdicts(feed, history(spark, sorted(landed))).collect()

        distinct = set(rows)
        assert len(got) == len(distinct)
        by_key = {}
        for r in got:
            by_key.setdefault((r.delivery_id, r.event_ts_utc, r.event_type), []).append(r)
        for key, group in by_key.items():
            verdicts = sorted(r.verdict for r in group)
            if key in landed:
                assert set(verdicts) == {"history"}
                continue
            assert verdicts.count("accepted") == 1 and set(verdicts) <= {"accepted", "feed"}
            first = min((r.arrival_ts, r.batch_id) for r in group)
            winner = next(r for r in group if r.verdict == "accepted")
            assert (winner.arrival_ts, winner.batch_id) == first
