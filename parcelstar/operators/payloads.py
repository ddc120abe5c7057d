"""What the original messages of the logs say: products ordered, and columns that disagree with them.

Messages are read with the types of their values kept (``variant``), so a number isn't taken for a text
of the same digits. Of repeated names in an object, the last counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from parcelstar.operators.staging import valid_only

AUDITED = {
    "orders": ["order_id", "customer_id", "store_id", "order_value", "payment_method", "promised_eta_min"],
    "deliveries": ["delivery_id", "order_id", "courier_id", "hub_id", "status", "base_cost", "fuel_surcharge", "other_cost", "currency"],
}
#: Wide enough for every stored number beside the decimals that a message may have more.
_NUMBER = DecimalType(38, 18)


def is_type(value: Column, *names: str) -> Column:
    """Whether a ``variant`` holds a value of one of the types."""
    kind = F.schema_of_variant(value)
    return F.coalesce(reduce(Column.__or__, [kind.startswith(n) for n in names]), F.lit(False))


def order_items(raw_orders: DataFrame) -> DataFrame:
    """The items of each order's latest message that lists any: ``order_id, sku, qty``.

    An empty list empties the order. Elements that aren't objects with a text as ``sku`` are left out, and a ``qty`` that
    isn't written as a whole number counts as 0.
    """
    # As an array, a text that looks like one is NULL; as a text, what the last of repeated names holds shows.
    items, last = (F.from_json("payload_json", f"items {kind}")["items"] for kind in ("array<string>", "string"))
    listed = valid_only(raw_orders).select("order_id", "event_ts_utc", "raw_order_id", F.when(items.isNotNull() & last.startswith("["), items).alias("items"))
    objects = F.transform(F.filter("items", lambda x: x.startswith("{")), lambda x: F.from_json(x, "sku variant, qty variant"))
    found = F.transform(F.filter(objects, lambda x: is_type(x["sku"], "STRING")), lambda x: F.struct(
        x["sku"].cast("string").alias("sku"), F.when(is_type(x["qty"], "BIGINT"), x["qty"].cast("bigint")).otherwise(0).alias("qty")))
    latest = (listed.where(F.col("items").isNotNull()).select("order_id", "event_ts_utc", "raw_order_id", found.alias("items")).groupBy("order_id")
              .agg(F.max_by("items", F.struct("event_ts_utc", "raw_order_id")).alias("items")))
    return latest.select("order_id", F.inline("items"))


def sku_demand(raw_orders: DataFrame) -> DataFrame:
    """Orders that hold each product, and units of it over all orders.

    Items are summed up by order and product first, so a product that is in every order costs a row a task.
    """
    per_order = order_items(raw_orders).groupBy("sku", "order_id").agg(F.sum("qty").alias("units"))
    return per_order.groupBy("sku").agg(F.count("*").alias("orders"), F.sum("units").alias("units"))


def compared(log: str, rows: DataFrame) -> DataFrame:
    """Each stored value whose name the row's message has, beside the message's: ``log, src_system, raw_id, column_name,
    stored, payload, verdict``.

    The verdict is ``missing`` if only the message has a value, ``differing`` if the stored value isn't
    the same, and NULL if nothing is wrong. All columns are compared in one pass.
    """
    names = AUDITED[log]
    numbers = {f.name for f in rows.schema if f.dataType.typeName() in ("decimal", "integer", "long")}
    read = rows.select("*", F.json_object_keys("payload_json").alias("_names"),
                       F.from_json("payload_json", ", ".join(f"{c} variant" for c in names)).alias("_said"))

    def one(name: str) -> Column:
        kept, said = F.col(name), F.col("_said")[name]
        if name in numbers:
            same = is_type(said, "BIGINT", "DECIMAL", "DOUBLE", "FLOAT") & (F.try_variant_get(said, "$", _NUMBER.simpleString()) == kept.cast(_NUMBER))
        else:
            same = is_type(said, "STRING") & (F.try_variant_get(said, "$", "string") == kept)
        is_null = is_type(said, "VOID")
        verdict = F.when(kept.isNull(), F.when(~is_null, "missing")).when(is_null | ~F.coalesce(same, F.lit(False)), "differing")
        return F.when(F.array_contains("_names", name), F.struct(
            F.lit(name).alias("column_name"), kept.cast("string").alias("stored"), F.to_json(said).alias("payload"), verdict.alias("verdict")))

    found = F.filter(F.array(*map(one, names)), lambda x: x.isNotNull())
    return read.select(F.lit(log).alias("log"), "src_system", F.col(rows.columns[0]).alias("raw_id"), F.inline(found))


def payload_audit(comparisons: DataFrame) -> DataFrame:
    """Values checked, missing and differing, by log, source and column."""
    return comparisons.groupBy("log", "src_system", "column_name").agg(
        F.count("*").alias("checked"), F.count_if(F.col("verdict") == "missing").alias("missing"),
        F.count_if(F.col("verdict") == "differing").alias("differing"))
