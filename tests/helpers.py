"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["raw_orders", "raw_deliveries", "delivery_feed", "order_feed", "dim_hub", "dim_courier",
          "dim_date", "project_settings"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_multiset(a, b):
    a, b = norm_rows(a), norm_rows(b)
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
