"""A hot key is reduced before it is shuffled.

One purchase re-sent tens of thousands of times (made up for the test) must
reach each exchange as at most one row per map task and day, never as its raw
events; the counts are read from the executed plan's shuffle metrics.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronofold.operators.state import latest_state
from chronofold.spec import  PURCHASE_FEED, PURCHASE_SCHEMA

EVENTS, FILES, DAYS = 40_000, 4, 3


def shuffle_records(df) -> list[int]:
    """Records written by every exchange of an executed (adaptive) plan."""
    seen, out = set(), []

    def walk(node):
        if node is None or node.hashCode() in seen:
            return
        seen.add(node.hashCode())
        metrics = node.metrics()
        if metrics.contains("shuffleRecordsWritten"):
            out.append(metrics.get("shuffleRecordsWritten").get().value())
        for attr in ("finalPhysicalPlan", "plan"):
            if hasattr(node, attr):
                try:
                    walk(getattr(node, attr)())
                except Exception:
                    pass
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return out


@pytest.fixture(scope="module")
def hot_feed(spark, tmp_path_factory):
    start = dt.datetime(2023, 1, 1)
    rows = spark.range(EVENTS).select(
        F.lit(1).cast("long").alias("purchase_id"), (F.col("id") % 5).alias("buyer_id"),
        F.lit(7).cast("long").alias("prod_item_id"), F.lit(dt.date(2023, 1, 1)).alias("order_date"),
        F.lit(dt.date(2023, 1, 1)).alias("release_date"), F.lit(9).cast("long").alias("producer_id"),
        F.lit(202301).cast("long").alias("purchase_partition"),
        F.lit(202301).cast("long").alias("prod_item_partition"),
        F.lit(None).cast("double").alias("purchase_total_value"), F.lit("APROVADA").alias("purchase_status"),
        (F.lit(start) + F.make_interval(secs=F.col("id") % 86_400)).alias("transaction_datetime"),
        F.date_add(F.lit(start.date()), (F.col("id") % DAYS).cast("int")).alias("transaction_date"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in PURCHASE_SCHEMA.fields])
    path = str(tmp_path_factory.mktemp("hot") / "feed")
    rows.repartition(FILES).write.parquet(path)
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


def test_latest_state_shuffles_one_row_per_map_task(hot_feed):
    df = latest_state(hot_feed, PURCHASE_FEED)
    df.write.format("noop").mode("overwrite").save()
    records = shuffle_records(df)
    assert records and max(records) <= FILES


def test_salted_item_resolution_keeps_every_pair(spark, data_root):
    from chronofold.operators.state import resolve_item_keys, state_as_of
    from chronofold.plans.load import Feeds

    f = Feeds.from_folder(spark, str(data_root / "sf0.001"))
    for day in ("2023-01-05", "2023-01-20", "2023-02-14"):
        headers = state_as_of(f.purchases, PURCHASE_FEED, day)
        plain = sorted(map(tuple, resolve_item_keys(headers, f.items, day).collect()))
        salted = sorted(map(tuple, resolve_item_keys(headers, f.items, day, hot_rows=2).collect()))
        assert salted == plain
