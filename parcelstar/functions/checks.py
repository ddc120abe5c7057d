"""Schema rules of the landed logs, as Column predicates.

An incoming row must fit the stored schema before it lands: required
columns set, texts within their length in characters, numbers within their
decimal type after rounding, and payloads that are valid JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from parcelstar.schemas import DISTANCE, MONEY

# A sentinel that closes a JSON array around the payload. The parser stops
# after the first complete value, so trailing text would otherwise pass:
# wrapping the payload as the first of two elements makes any unbalanced or
# trailing text change the element count or the sentinel.
_SENTINEL = "\\u0000end-of-payload"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(c: Column) -> Column:
    """True when ``c`` holds one complete JSON value (RFC 8259), else False.

    Objects may repeat a name. NULL input gives NULL; the caller checks missing values separately.
    """
    wrapped = F.concat(F.lit("["), c, F.lit('\n,"' + _SENTINEL + '"]'))
    items = F.from_json(wrapped, "array<string>", _STRICT)
    # A payload that closes the array itself could imitate the end, but not inside an object too.
    inside = F.from_json(F.concat(F.lit('{"k":'), c, F.lit("\n}")), "k string, _corrupt_record string", _STRICT)["_corrupt_record"].isNull()
    ok = inside & (F.size(items) == 2) & (F.get(items, F.lit(1)) == F.lit("\u0000end-of-payload"))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(ok, F.lit(False)))


@dataclass(frozen=True)
class Contract:
    """What a stored log accepts."""

    required: tuple[str, ...]
    text_limits: dict[str, int]
    decimals: dict[str, DecimalType]
    json_columns: tuple[str, ...] = ("payload_json",)


DELIVERY_CONTRACT = Contract(
    required=("src_system", "event_type", "event_ts_utc", "order_id", "delivery_id", "payload_json"),
    # Maximum text lengths in characters, as declared by the stored schema.
    text_limits={"src_system": 64, "event_type": 32, "order_id": 64, "delivery_id": 64,
                 "courier_id": 64, "hub_id": 64, "status": 32, "currency": 3,
                 "validation_notes": 255},
    decimals={"distance_km": DISTANCE, "base_cost": MONEY, "fuel_surcharge": MONEY,
              "other_cost": MONEY},
)

ORDER_CONTRACT = Contract(
    required=("src_system", "event_type", "event_ts_utc", "order_id", "payload_json"),
    # Maximum text lengths in characters, as declared by the stored schema.
    text_limits={"src_system": 64, "event_type": 32, "order_id": 64, "customer_id": 64,
                 "store_id": 64, "payment_method": 32, "validation_notes": 255},
    decimals={"order_value": MONEY},
)


def to_decimal(c: Column, t: DecimalType) -> Column:
    """A double as a decimal of type ``t``: from its shortest decimal text,
    rounded half away from zero; NULL when it does not fit (or is not finite)."""
    return c.try_cast(t)


def broken_rules(contract: Contract, columns: list[str]) -> Column:
    """Array of the rules a row breaks, as ``'<rule>:<column>'`` strings (empty when none)."""
    checks: list[Column] = []
    for c in contract.required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, limit in contract.text_limits.items():
        if c in columns:
            checks.append(F.when(F.char_length(F.col(c)) > limit, F.lit(f"length:{c}")))
    for c, t in contract.decimals.items():
        if c in columns:
            checks.append(F.when(F.col(c).isNotNull() & to_decimal(F.col(c), t).isNull(),
                                 F.lit(f"range:{c}")))
    for c in contract.json_columns:
        checks.append(F.when(F.col(c).isNotNull() & ~is_valid_json(F.col(c)), F.lit(f"json:{c}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
