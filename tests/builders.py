"""Small hand-made tables in the stored schemas (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from parcelstar.schemas import DIM_COURIER, DIM_DATE, DIM_HUB, RAW_DELIVERIES, RAW_ORDERS

T0 = dt.datetime(2024, 12, 28)


def ts(day, h, m, s=0, us=0):
    return dt.datetime(2024, 12, day, h, m, s, us)


def delivery(rid, delivery_id, courier, hub, status, promised, actual, costs, event_type="drop",
             valid=1, event_ts=None):
    base, fuel, other = (None if c is None else Decimal(str(c)) for c in costs)
    return (rid, "test", event_type, event_ts or T0 + dt.timedelta(seconds=rid), T0, "ORD_" + delivery_id[4:],
            delivery_id, courier, hub, status, promised, actual, Decimal("1.000"), base, fuel, other, "INR",
            "{}", valid, None if valid else "flagged")


# Edge cases of the delivery measures: equal times, 40 s late, early failed drop,
# missing actual time and costs, NULL hub and courier crossing midnight, missing
# promise, an invalid row and a second event of one delivery.
EDGE_DELIVERIES = [
    delivery(1, "DEL_1", "COURIER_1", "HUB_BLR", "delivered", ts(28, 10, 0), ts(28, 10, 0), (70, 10, 5)),
    delivery(2, "DEL_2", "COURIER_1", "HUB_BLR", "delivered", ts(28, 10, 0, 30), ts(28, 10, 1, 10), (40, 4, 3)),
    delivery(3, "DEL_3", "COURIER_2", "HUB_MUM", "failed", ts(28, 12, 0), ts(28, 11, 58, 30), (50, None, None)),
    delivery(4, "DEL_4", "COURIER_2", "HUB_MUM", "out_for_delivery", ts(30, 9, 0), None, (None, None, None)),
    delivery(5, "DEL_5", None, None, "delivered", ts(30, 23, 55), ts(31, 0, 10), (60, 6, 4.01)),
    delivery(6, "DEL_6", "COURIER_3", "HUB_DEL", "returned", None, ts(30, 8, 0), (45, 4.5, 3)),
    delivery(7, "DEL_7", "COURIER_9", "HUB_HYD", "delivered", ts(28, 10, 0), ts(28, 10, 5), (80, 8, 9), valid=0),
    delivery(8, "DEL_1", "COURIER_1", "HUB_BLR", "delivered", ts(28, 10, 0), ts(28, 10, 0), (70, 10, 6),
             event_type="cost_posted"),
]


def deliveries(spark, rows=EDGE_DELIVERIES):
    return spark.createDataFrame(rows, RAW_DELIVERIES)


def order(rid, order_id, event_type, event_ts, payment, valid=1, value="10.00"):
    return (rid, "test", event_type, event_ts, event_ts, order_id, "CUST_1", "STORE_1", Decimal(value),
            payment, 30, "{}", valid, None)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def empty_dims(spark):
    return (spark.createDataFrame([], DIM_HUB), spark.createDataFrame([], DIM_COURIER),
            spark.createDataFrame([], DIM_DATE))
