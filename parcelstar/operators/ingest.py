"""Landing incoming events: schema checks, deduplication and storage ids.

A feed row lands when it fits the stored schema of its log. Rows repeated
in every column (a batch delivered twice) count once. Delivery events are
also unique on ``(delivery_id, event_ts_utc, event_type)``: a key the log
already holds never lands again, and within the feed the earliest passing
arrival wins. Everything that does not land is returned with its reasons
so it can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.checks import (
    DELIVERY_CONTRACT,
    ORDER_CONTRACT,
    Contract,
    broken_rules,
    to_decimal,
)
from parcelstar.functions.times import round_to_millis, utc_to_ist
from parcelstar.operators.keys import assign_keys, max_value
from parcelstar.schemas import RAW_DELIVERIES, RAW_ORDERS

DELIVERY_KEY = ["delivery_id", "event_ts_utc", "event_type"]
_TIMES = ("event_ts_utc", "promised_drop_utc", "actual_drop_utc")
REJECT_COLUMNS = ["feed", "batch_id", "arrival_ts", "order_id", "delivery_id", "reason", "row_json"]


@dataclass
class Landing:
    """The outcome of landing one feed: rows to append and rows to quarantine."""

    accepted: DataFrame
    rejects: DataFrame


def row_digest(columns: Sequence[str]) -> Column:
    """A SHA-256 that tells rows of these columns apart, NULLs and microseconds included."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)


def checked_rows(feed: DataFrame, contract: Contract) -> DataFrame:
    """Distinct feed rows with ``_broken``, the array of rules each row breaks."""
    return feed.dropDuplicates().withColumn("_broken", broken_rules(contract, feed.columns))


def check_contract(rows: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit a log's schema and those that do not.

    Returns ``(accepted, rejected)``; ``rejected`` carries ``reasons``, the
    array of broken rules. Every input row lands in exactly one of the two.
    """
    checked = rows.withColumn("_broken", broken_rules(contract, rows.columns))
    accepted = checked.where(F.size("_broken") == 0).drop("_broken")
    rejected = checked.where(F.size("_broken") > 0).withColumnRenamed("_broken", "reasons")
    return accepted, rejected


def schema_rejects(checked: DataFrame, feed_name: str) -> DataFrame:
    """One row per rejected row and broken rule, in quarantine shape."""
    bad = checked.where(F.size("_broken") > 0)
    row_cols = [c for c in checked.columns if c != "_broken"]
    delivery = F.col("delivery_id") if "delivery_id" in row_cols else F.lit(None).cast("string")
    return bad.select(
        F.lit(feed_name).alias("feed"), "batch_id", "arrival_ts", "order_id",
        delivery.alias("delivery_id"), F.explode("_broken").alias("reason"),
        F.to_json(F.struct(*row_cols), {"ignoreNullFields": "false"}).alias("row_json"),
    )


def _normalized(passing: DataFrame, schema, decimals: dict) -> DataFrame:
    """Passing feed rows in the stored log's types, with transport columns kept.

    Times round to the nearest millisecond (halves up), doubles become
    decimals from their shortest text (halves away from zero), the ingest
    time is the arrival time in IST, and an unset validity flag means valid.
    """
    cols = []
    for f in schema.fields[1:]:
        name = f.name
        if name == "ingest_ts_ist":
            c = round_to_millis(utc_to_ist(F.col("arrival_ts")))
        elif name in _TIMES:
            c = round_to_millis(F.col(name))
        elif name in decimals:
            c = to_decimal(F.col(name), decimals[name])
        elif name == "is_valid":
            c = F.coalesce(F.col("is_valid"), F.lit(1))
        else:
            c = F.col(name)
        cols.append(c.alias(name))
    # The original values of the columns changed above: two feed rows that
    # differ only below a millisecond stay distinguishable, so exactly one
    # of them can win their key.
    changed = [c for c in (*_TIMES, *decimals, "is_valid") if c in passing.columns]
    orig = F.struct(*[F.col(c) for c in changed]).alias("_orig")
    return passing.select("batch_id", "arrival_ts", *cols, orig)


def normalized_deliveries(checked: DataFrame) -> DataFrame:
    return _normalized(checked.where(F.size("_broken") == 0), RAW_DELIVERIES,
                       DELIVERY_CONTRACT.decimals)


def normalized_orders(checked: DataFrame) -> DataFrame:
    return _normalized(checked.where(F.size("_broken") == 0), RAW_ORDERS, ORDER_CONTRACT.decimals)


def landed_keys(history: DataFrame, rows: DataFrame, key: Sequence[str],
                prune: tuple[str, Column] | None = None) -> DataFrame:
    """The keys of ``rows`` that ``history`` already holds.

    The history's keys are scanned once and joined to those of the feed. With ``prune = (column, expression)``, where
    ``column`` is a history column laid out as folders and ``expression``
    computes it from a feed row, only the folders that a feed key can fall
    in are read, whatever the size of the feed.
    """
    key = list(key)
    if prune is None:
        feed_keys = rows.select(*key).distinct()
        matched = history.select(*key).join(feed_keys, key, "left_semi")
    else:
        name, expr = prune
        feed_keys = rows.select(*key, expr.alias(name)).distinct()
        # The folders to read are named outright, so they are pruned whatever join Spark picks. Files that aren't in
        # such folders are left out by the times of their rows.
        times = [c for c in key if rows.schema[c].dataType.typeName() == "timestamp_ntz"]
        span = rows.agg(F.collect_set(expr).alias("folders"), *[f(c).alias(f"{f.__name__}_{c}") for c in times for f in (F.min, F.max)]).first()
        history = history.where(F.col(name).isin(span["folders"]))
        for c in times:
            history = history.where(F.col(c).between(F.lit(span[f"min_{c}"]).cast("timestamp_ntz"), F.lit(span[f"max_{c}"]).cast("timestamp_ntz")))
        matched = history.select(*key, name).join(feed_keys, key + [name], "left_semi")
    return matched.select(*key).distinct()


def key_verdicts(rows: DataFrame, history: DataFrame, key: Sequence[str],
                 order_cols: Sequence[str], prune: tuple[str, Column] | None = None) -> DataFrame:
    """Add ``verdict``: ``history``, ``accepted`` (first arrival of a new key) or ``feed``.

    The first arrival of each key is found with a ``min`` aggregate, which
    Spark reduces map-side, and joined back on the key; a key repeated by a
    third of the feed is split across tasks by adaptive skew-join handling
    instead of landing in one window partition. ``order_cols`` must order
    rows totally; :func:`row_digest` as the last one makes them do so.
    """
    key = list(key)
    order = F.struct(*[F.col(c) for c in order_cols])
    first = rows.groupBy(*key).agg(F.min(order).alias("_first"))
    landed = landed_keys(history, rows, key, prune).withColumn("_landed", F.lit(True))
    marked = rows.join(first, key, "inner").join(landed, key, "left")
    verdict = (F.when(F.col("_landed"), F.lit("history"))
               .when(order == F.col("_first"), F.lit("accepted"))
               .otherwise(F.lit("feed")))
    return marked.select(*rows.columns, verdict.alias("verdict"))


def reject_duplicates(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
                      order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into first arrivals of new keys and the rest.

    A key ``existing`` holds never lands again; among the batch's rows of a
    new key the first by ``order_by`` (a total order) wins. Returns
    ``(accepted, rejected)``; ``rejected`` has ``verdict`` set to
    ``history`` or ``feed``.
    """
    verdicts = key_verdicts(batch, existing, keys, order_by)
    accepted = verdicts.where(F.col("verdict") == "accepted").drop("verdict")
    return accepted, verdicts.where(F.col("verdict") != "accepted")


def _arrival_order(df: DataFrame, leading: Sequence[str]) -> list[str]:
    """A total order by ``leading``, then the short columns, then ``_digest`` for what texts decide."""
    texts = ("payload_json", "validation_notes", "_digest")
    return [*leading, *[c for c in df.columns if c not in (*leading, *texts)], "_digest"]


def _judged_deliveries(feed: DataFrame, history: DataFrame, prune: tuple[str, Column] | None
                       ) -> tuple[DataFrame, list[str], DataFrame]:
    """Rows that keep the log's schema with their key verdict, their arrival order, and all rejects."""
    checked = checked_rows(feed, DELIVERY_CONTRACT).checkpoint(eager=True)
    passing = normalized_deliveries(checked)
    row_cols = [c for c in passing.columns if c != "_orig"]
    passing = passing.withColumn("_digest", row_digest(passing.columns))
    order = _arrival_order(passing, ["arrival_ts", "batch_id", *DELIVERY_KEY])
    verdicts = key_verdicts(passing, history, DELIVERY_KEY, order, prune).checkpoint(eager=True)
    losers = verdicts.where(F.col("verdict") != "accepted")
    dup_rejects = losers.select(
        F.lit("deliveries").alias("feed"), "batch_id", "arrival_ts", "order_id", "delivery_id",
        F.concat(F.lit("duplicate:"), F.col("verdict")).alias("reason"),
        F.to_json(F.struct(*row_cols), {"ignoreNullFields": "false"}).alias("row_json"),
    )
    return verdicts, order, schema_rejects(checked, "deliveries").unionByName(dup_rejects)


def delivery_rejects(feed: DataFrame, history: DataFrame,
                     prune: tuple[str, Column] | None = None) -> DataFrame:
    """What :func:`land_deliveries` would reject, without numbering the rows that it would accept."""
    return _judged_deliveries(feed, history, prune)[2]


def order_rejects(feed: DataFrame) -> DataFrame:
    """What :func:`land_orders` would reject: rows that break the log's schema."""
    return schema_rejects(checked_rows(feed, ORDER_CONTRACT), "orders")


def land_deliveries(feed: DataFrame, history: DataFrame, start_id: int | None = None,
                    prune: tuple[str, Column] | None = None) -> Landing:
    """Check, deduplicate and number incoming delivery events.

    ``accepted`` has the stored log's schema with new ``raw_delivery_id``
    values above the log's maximum (``start_id`` when the caller knows it),
    increasing with arrival time. ``rejects`` holds schema violations (one
    row per broken rule) and key duplicates (``duplicate:history`` or
    ``duplicate:feed``). ``prune = (column, expression)`` names a history
    column laid out as folders and how to compute it from an event, so the
    key check reads only the folders the feed can match.
    """
    verdicts, order, rejects = _judged_deliveries(feed, history, prune)
    winners = verdicts.where(F.col("verdict") == "accepted").drop("verdict")
    if start_id is None:
        start_id = max_value(history, "raw_delivery_id")
    accepted = assign_keys(winners, [F.col(c) for c in order], "raw_delivery_id", start=start_id)
    return Landing(accepted.select(*RAW_DELIVERIES.fieldNames()), rejects)


def land_orders(feed: DataFrame, history: DataFrame, start_id: int | None = None) -> Landing:
    """Check and number incoming order events.

    Orders have no business key: equal events arriving at different times
    all land. New ``raw_order_id`` values lie above the log's maximum
    (``start_id`` when the caller knows it) and increase with arrival time.
    """
    checked = checked_rows(feed, ORDER_CONTRACT).checkpoint(eager=True)
    passing = normalized_orders(checked)
    passing = passing.withColumn("_digest", row_digest(passing.columns))
    order = _arrival_order(passing, ["arrival_ts", "batch_id"])
    if start_id is None:
        start_id = max_value(history, "raw_order_id")
    accepted = assign_keys(passing, [F.col(c) for c in order], "raw_order_id", start=start_id)
    return Landing(accepted.select(*RAW_ORDERS.fieldNames()), schema_rejects(checked, "orders"))


def contract_rejects(delivery_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Every distinct incoming row that breaks its log's schema, once per broken rule."""
    d = schema_rejects(checked_rows(delivery_feed, DELIVERY_CONTRACT), "deliveries")
    return d.unionByName(order_rejects(order_feed)).drop("row_json")


def delivery_key_verdicts(delivery_feed: DataFrame, history: DataFrame) -> DataFrame:
    """For each distinct feed row with a full key: new, already landed, or repeated in the feed.

    Schema checks are ignored here; the key's time is rounded to the
    millisecond as it would be stored.
    """
    rows = (delivery_feed.dropDuplicates().withColumn("_digest", row_digest(delivery_feed.columns))
            .drop("payload_json", "validation_notes").withColumn("_orig", F.col("event_ts_utc"))
            .withColumn("event_ts_utc", round_to_millis(F.col("event_ts_utc")))
            .where(F.col("delivery_id").isNotNull() & F.col("event_ts_utc").isNotNull()
                   & F.col("event_type").isNotNull()))
    order = _arrival_order(rows, ["arrival_ts", "batch_id", *DELIVERY_KEY])
    return key_verdicts(rows, history, DELIVERY_KEY, order).select(
        "batch_id", "arrival_ts", "delivery_id", "event_ts_utc", "event_type", "verdict")


def rejects_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per feed and reason."""
    return rejects.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
