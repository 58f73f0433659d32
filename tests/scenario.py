"""Three purchases, made up for the tests, with histories worked out by hand.

101 is ordered before its item is known, paid two days later, and its quantity is corrected.
202 is complete at once; its order date and seller are corrected, then it is cancelled.
303 has its item before its header, and learns its subsidiary late and wrongly at first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chronofold.spec import EXTRA_INFO_SCHEMA, ITEM_SCHEMA, PURCHASE_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def purchase(pid, buyer, item, producer, ordered, released, status, at) -> tuple:
    o = d(ordered)
    return (pid, buyer, item, o, d(released) if released else None, producer,
            o.year * 100 + o.month, o.year * 100 + o.month, None, status, ts(at), ts(at).date())


def item(item_key, pid, product, qty, value, at) -> tuple:
    t = ts(at)
    return (item_key, pid, t.year * 100 + t.month, product, qty, value, t, t.date())


def extra(pid, subsidiary, at) -> tuple:
    t = ts(at)
    return (pid, t.year * 100 + t.month, subsidiary, t, t.date())


PURCHASES = [
    purchase(101, 31, 9, 7001, "2023-04-03", None, "INICIADA", "2023-04-03 09:15:00"),
    purchase(101, 31, 9, 7001, "2023-04-03", "2023-04-06", "APROVADA", "2023-04-06 12:00:00"),
    purchase(202, 32, 10, 7002, "2023-04-10", "2023-04-10", "APROVADA", "2023-04-10 18:30:00"),
    purchase(202, 32, 10, 7003, "2023-04-09", "2023-04-10", "APROVADA", "2023-05-02 07:45:00"),
    purchase(202, 32, 10, 7003, "2023-04-09", "2023-04-10", "CANCELADA", "2023-05-15 16:20:00"),
    purchase(303, 33, 11, 7004, "2023-05-01", "2023-05-01", "APROVADA", "2023-05-01 20:00:00"),
]
ITEMS = [
    item(9, 101, 501, 1, 80.25, "2023-04-05 10:00:00"),
    item(9, 101, 501, 3, 80.25, "2023-04-20 10:00:00"),
    item(10, 202, 502, 2, 300.00, "2023-04-10 18:31:00"),
    item(11, 303, 503, 1, 45.50, "2023-04-28 06:00:00"),
]
EXTRAS = [
    extra(101, "nacional", "2023-04-03 09:20:00"),
    extra(202, "internacional", "2023-04-10 18:32:00"),
    extra(303, "nacional", "2023-05-20 11:00:00"),
    extra(303, "internacional", "2023-06-01 11:00:00"),
]

# (purchase, version, known on, type, reasons, subsidiary, gmv date, amount)
EXPECTED_HISTORY = [
    (101, 1, "2023-04-03", "INITIAL", ["NEW"], "nacional", None, "0.00"),
    (101, 2, "2023-04-05", "LATE_ARRIVAL",
     ["VALUE_CORRECTED", "QUANTITY_CORRECTED", "PRODUCT_CHANGED", "LATE_COMPONENT_ARRIVED"], "nacional", None, "0.00"),
    (101, 3, "2023-04-06", "RESTATEMENT", ["RELEASE_DATE_CHANGED", "STATUS_CHANGED"], "nacional", "2023-04-06", "80.25"),
    (101, 4, "2023-04-20", "RESTATEMENT", ["QUANTITY_CORRECTED"], "nacional", "2023-04-06", "80.25"),
    (202, 1, "2023-04-10", "INITIAL", ["NEW"], "internacional", "2023-04-10", "300.00"),
    (202, 2, "2023-05-02", "RESTATEMENT", ["ORDER_DATE_CHANGED", "PRODUCER_CHANGED"], "internacional", "2023-04-10", "300.00"),
    (202, 3, "2023-05-15", "RESTATEMENT", ["STATUS_CHANGED"], "internacional", "2023-04-10", "0.00"),
    (303, 1, "2023-05-01", "INITIAL", ["NEW"], "UNKNOWN", "2023-05-01", "45.50"),
    (303, 2, "2023-05-20", "LATE_ARRIVAL", ["SUBSIDIARY_ARRIVED_LATE", "LATE_COMPONENT_ARRIVED"], "nacional", "2023-05-01", "45.50"),
    (303, 3, "2023-06-01", "RESTATEMENT", ["SUBSIDIARY_RESTATED"], "internacional", "2023-05-01", "45.50"),
]


def frames(spark: SparkSession, purchases=None, items=None, extras=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.createDataFrame(PURCHASES if purchases is None else purchases, PURCHASE_SCHEMA),
            spark.createDataFrame(ITEMS if items is None else items, ITEM_SCHEMA),
            spark.createDataFrame(EXTRAS if extras is None else extras, EXTRA_INFO_SCHEMA))
