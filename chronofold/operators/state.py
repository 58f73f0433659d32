"""Feed state: compact a change feed to its latest row per key.

Last writer wins, whole row: the winning event is the one with the greatest
``transaction_datetime`` (NULL is oldest), then the greatest ingestion day, then
the greatest remaining columns in declared order with NULLs losing. The winner's
NULLs overwrite earlier values, and an event that lands later with an older
timestamp loses. Exact duplicates tie on every column, so they count once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.functions.columns import desc_all, salt_hot_keys, top_one
from chronofold.spec import EXTRA_INFO_FEED, HOT_KEY_ROWS, ITEM_FEED, PURCHASE_FEED, FeedSpec

DateLike = dt.date | str


def _date(d: DateLike):
    return F.lit(d).cast("date")


def winner_order(spec: FeedSpec, keys: list[str]):
    """Sort keys that put a feed's winning event first within its key."""
    return desc_all([spec.ts, spec.day, *spec.tie_break_columns(keys)])


def latest_state(feed: DataFrame, spec: FeedSpec, key: str | None = None) -> DataFrame:
    """One row per key holding all columns of its winning event.

    Rows whose key is NULL have no state and are ignored.
    """
    key = key or spec.key
    rows = feed.select(*spec.columns).where(F.col(key).isNotNull())
    return top_one(rows, [key], winner_order(spec, [key]))


def day_slice(feed: DataFrame, spec: FeedSpec, day: DateLike) -> DataFrame:
    """Rows ingested on exactly ``day``; a partition filter on a day-partitioned feed."""
    return feed.where(F.col(spec.day) == _date(day))


def through_day(feed: DataFrame, spec: FeedSpec, day: DateLike, inclusive: bool = True) -> DataFrame:
    """Rows known by the end of ``day`` (or strictly before it)."""
    c = F.col(spec.day)
    return feed.where(c <= _date(day) if inclusive else c < _date(day))


def state_as_of(feed: DataFrame, spec: FeedSpec, day: DateLike, key: str | None = None) -> DataFrame:
    """The state as it stood at the end of ``day``, stamped ``state_date``.

    Only rows ingested on or before ``day`` are read, whatever their timestamp,
    so later rows cannot leak into a rerun of a past day.
    """
    state = latest_state(through_day(feed, spec, day), spec, key)
    return state.withColumn("state_date", _date(day))


def fold_state(saved: DataFrame, feed: DataFrame, spec: FeedSpec, saved_day: DateLike,
               day: DateLike, key: str | None = None) -> DataFrame:
    """Merge every feed row ingested in ``(saved_day, day]`` into a saved state.

    Skipped days are included, so a lone rerun or a missed day loses nothing.
    The result equals :func:`state_as_of` at ``day``; a key with no new rows keeps
    its saved row.
    """
    new_rows = feed.where((F.col(spec.day) > _date(saved_day)) & (F.col(spec.day) <= _date(day)))
    merged = saved.select(*spec.columns).unionByName(new_rows.select(*spec.columns))
    return latest_state(merged, spec, key).withColumn("state_date", _date(day))


def ingestion_days(feeds: list[tuple[DataFrame, FeedSpec]]) -> DataFrame:
    """Distinct ingestion days with at least one row in any feed, ascending, as ``day``."""
    days = [f.select(F.col(s.day).alias("day")).where(F.col("day").isNotNull()).distinct() for f, s in feeds]
    return reduce(DataFrame.union, days).distinct().orderBy("day")


def affected_keys(purchases: DataFrame, items: DataFrame, extras: DataFrame, day: DateLike,
                  key: str = "purchase_id") -> DataFrame:
    """Purchases touched on ``day`` by any feed, including those with no header yet.

    A row landed on ``day`` counts whatever its timestamp; item rows without a
    purchase key are ignored.
    """
    parts = [
        day_slice(f, spec, day).select(key).where(F.col(key).isNotNull())
        for f, spec in ((purchases, PURCHASE_FEED), (items, ITEM_FEED), (extras, EXTRA_INFO_FEED))
    ]
    return reduce(DataFrame.union, parts).distinct()


def affected_by_item(purchases: DataFrame, items: DataFrame, extras: DataFrame, header_state: DataFrame,
                     day: DateLike) -> DataFrame:
    """Purchases touched on ``day`` when items are joined by item key: by their own header or
    extra info, or by an item that their header in ``header_state`` points at."""
    own = affected_keys(purchases, items.where(F.lit(False)), extras, day)
    return own.union(resolve_item_keys(header_state, items, day).select("purchase_id")).distinct()


def resolve_item_keys(header_state: DataFrame, items: DataFrame, day: DateLike,
                      hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Map the items changed on ``day`` to every purchase whose header points at them.

    ``header_state`` is the purchase state at the end of ``day``. The changed
    items are distinct, so the join emits one row per pointing purchase and no
    pairs. An item pointed at by more than ``hot_rows`` headers is salted, so its
    headers are spread over several tasks instead of one.
    """
    changed = (day_slice(items, ITEM_FEED, day)
               .select("prod_item_id").where(F.col("prod_item_id").isNotNull()).distinct())
    headers = header_state.select("prod_item_id", "purchase_id").where(F.col("prod_item_id").isNotNull())
    headers, changed = salt_hot_keys(headers, "prod_item_id", "purchase_id", changed, "prod_item_id", hot_rows)
    return headers.join(changed, ["prod_item_id", "_salt"], "inner").select("prod_item_id", "purchase_id")
