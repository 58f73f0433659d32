"""Continuous loading: the feeds read as streams, the history kept current.

The three landed feeds are read with Structured Streaming (file sources with the
declared schemas) and unioned into one stream tagged by feed. Each micro-batch,
in ``foreachBatch``:

1. The batch's rows are appended to a bronze copy of each feed, by ingestion day, in a
   folder named by the batch id, so a re-executed batch overwrites itself instead of
   adding duplicates.
2. An ingestion day is *closed* once a later day has been seen. Closed days not
   yet loaded are loaded in day order as one set-based replay from the first of
   them, cut to the last closed day, which gives exactly the rows of loading them
   one by one. It reads the feed states saved at the last load and the bronze rows of
   the days since, not all rows ever landed. Rows that arrive for a day already loaded
   trigger a replay from that day, so nothing is ever dropped for lateness (no
   ``withWatermark``: late corrections are the point of the model).
3. What each closed day changed in the daily GMV is stored under that day; the daily
   table, now or as of any closed day, is the sum of those changes.

Progress (loaded days, feed states) lives in the warehouse and the
stream's checkpoint, so a stopped stream resumes at the first unprocessed day.
When the input is exhausted the last open day is closed too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.operators.closing import gmv_daily_changes
from chronofold.operators.versions import BROADCAST_KEYS
from chronofold.plans.load import Feeds, Warehouse, land_change_feeds, refresh_feed_states, replay_from_day, state_specs
from chronofold.sources.tables import (
    COMPRESSION,
    fresh_folder,
    list_dirs,
    mark_days,
    marked_days,
    newest_snapshot,
    publish_snapshots,
    read_history,
    read_snapshot,
    scan_optional_table,
)
from chronofold.spec import GMV_FEEDS

#: What one ingestion day (``known_on``) changed in the daily GMV.
CHANGES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("purchases", T.LongType()),
    T.StructField("known_on", T.DateType()),
])


class HistoryStream:
    """Keeps a warehouse's history (and optionally its daily GMV table) current
    from three landed feed folders read as streams."""

    def __init__(self, spark: SparkSession, landed_root: str, wh: Warehouse, keep_daily: bool = False):
        self.spark = spark
        self.landed_root = landed_root.rstrip("/")
        self.wh = wh
        self.keep_daily = keep_daily
        self.bronze = f"{wh.root.rstrip('/')}/bronze"
        self.daily_root = f"{wh.root.rstrip('/')}/gmv_daily"
        self.seen = f"{wh.root.rstrip('/')}/_seen_days"
        self.checkpoint = f"{wh.root.rstrip('/')}/_stream_checkpoint"

    # ------------------------------------------------------------------ sources

    def _stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        parts = []
        for spec in GMV_FEEDS:
            reader = self.spark.readStream.schema(spec.schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            s = (reader.parquet(f"{self.landed_root}/{spec.name}")
                 .select(*spec.columns).withColumn("_feed", F.lit(spec.name)))
            parts.append(s)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def _feeds_for(self, start: dt.date, end: dt.date) -> Feeds:
        """What a replay of ``[start, end]`` needs of the feeds: the newest states saved before
        ``start``, standing for all rows up to their day, and the bronze rows landed since."""
        frames = []
        for feed, spec in zip(GMV_FEEDS, state_specs(self.wh.item_key)):
            landed = scan_optional_table(self.spark, f"{self.bronze}/{feed.name}", spec.schema).select(*spec.columns)
            rows = landed.where(F.col(spec.day) <= F.lit(end))
            saved = newest_snapshot(self.spark, self.wh.states, spec.name, before=start)
            if saved is not None:
                rows = read_snapshot(self.spark, saved, spec).unionByName(rows.where(F.col(spec.day) > F.lit(saved.state_date)))
            frames.append(rows)
        return Feeds(*frames)

    # ------------------------------------------------------------------ progress

    def loaded_days(self) -> list[dt.date]:
        """Days already loaded, from the warehouse's day markers."""
        return marked_days(self.spark, self.wh.loaded)

    def _mark(self, days: list[dt.date]) -> None:
        mark_days(self.spark, self.wh.loaded, days)

    # ------------------------------------------------------------------ loading

    def _load_range(self, start: dt.date, end: dt.date, known_days: list[dt.date]) -> None:
        """Load every ingestion day in ``[start, end]`` as one replay from ``start``."""
        feeds = self._feeds_for(start, end)
        versions = replay_from_day(self.spark, feeds, self.wh, start)[1]
        done = [d for d in known_days if start <= d <= end]
        if self.keep_daily:
            self._refresh_daily(done, few=versions <= BROADCAST_KEYS)
        # The replay retired the states from ``start`` on; those left are the ones read above.
        publish_snapshots(self.spark, self.wh.states, refresh_feed_states(self.spark, feeds, self.wh, end)[0])
        self._mark(done)

    def _refresh_daily(self, days: list[dt.date], few: bool = False) -> None:
        """Store what each of ``days`` changed in the daily GMV, in place of what was stored for it.
        Only the versions of purchases that those days touched are compared. Where these are ``few``,
        they are sent to the stored history, so that a day's load does not move all of it. A day
        without changes gets a row of nothing, so that what an earlier load stored for it goes too."""
        history = read_history(self.spark, self.wh.history, fmt=self.wh.fmt)
        first, last = min(days), max(days)
        loaded = history.where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
        touched = loaded.select("purchase_id").distinct()
        scoped = history.where(F.col("transaction_date") <= F.lit(last)).join(
            F.broadcast(touched) if few else touched, "purchase_id", "left_semi")
        changes = gmv_daily_changes(scoped).where(F.col("known_on") >= F.lit(first))
        empty = self.spark.createDataFrame([(None, None, None, 0, d) for d in days], CHANGES_SCHEMA)
        (changes.select(*CHANGES_SCHEMA.fieldNames()).unionByName(empty).hint("rebalance", "known_on")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("known_on").parquet(self.daily_root))

    def _catch_up(self, batch_days: list[dt.date], all_days: list[dt.date], close_all: bool) -> None:
        """Load the days that became closed, or replay from a loaded day that just
        received late rows."""
        if not all_days:
            return
        loaded = self.loaded_days()
        last_loaded = max(loaded) if loaded else None
        newest = max(all_days)
        closed = [d for d in all_days if d < newest or close_all]
        pending = sorted(d for d in closed if last_loaded is None or d > last_loaded)
        late = sorted(d for d in batch_days if last_loaded is not None and d <= last_loaded)
        if late:
            start, end = late[0], max([last_loaded, *pending])
        elif pending:
            start, end = pending[0], pending[-1]
        else:
            return
        self._load_range(start, end, sorted(set(loaded) | set(closed)))

    def _all_seen_days(self) -> list[dt.date]:
        """Every ingestion day any batch has delivered, from day markers."""
        return marked_days(self.spark, self.seen)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for spec in GMV_FEEDS:
            rows = batch.where(F.col("_feed") == spec.name).select(*spec.columns)
            # Landed files hold one day each, so the rows need no dealing out by day again.
            (rows.write.mode("overwrite").partitionBy(spec.day)
             .parquet(f"{self.bronze}/{spec.name}/batch={batch_id}", compression=COMPRESSION))
        batch_days = sorted(r[0] for r in batch.select("transaction_date").distinct().collect() if r[0] is not None)
        batch.unpersist()
        # Marked only after the bronze write, so a crash here re-runs the batch.
        mark_days(self.spark, self.seen, batch_days)
        if batch_days:
            self._catch_up(batch_days, self._all_seen_days(), close_all=False)

    # ------------------------------------------------------------------ run

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process everything available, then close the last open day."""
        reader = self._stream(max_files_per_trigger)
        writer = (reader.writeStream.foreachBatch(self._batch)
                  .option("checkpointLocation", self.checkpoint).trigger(availableNow=True))
        query = writer.start()
        query.awaitTermination()
        self._catch_up([], self._all_seen_days(), close_all=True)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.wh.history, fmt=self.wh.fmt)

    def daily(self, as_of: dt.date | None = None) -> DataFrame:
        """The daily GMV by subsidiary, now or as it was known at the end of a closed day."""
        changes = scan_optional_table(self.spark, self.daily_root, CHANGES_SCHEMA)
        if as_of is not None:
            changes = changes.where(F.col("known_on") <= F.lit(as_of))
        return (changes.where("date is not null").groupBy("date", "subsidiary")
                .agg(F.sum("gmv").cast("decimal(28,2)").alias("gmv"), F.sum("purchases").alias("purchases"))
                .where("purchases != 0").orderBy("date", "subsidiary"))


def _stream_over_folder(spark: SparkSession, folder: str, keep_daily: bool) -> HistoryStream:
    root = fresh_folder(spark, "stream")
    landed = f"{root}/landed"
    land_change_feeds(spark, Feeds.from_folder(spark, folder), landed).count()
    stream = HistoryStream(spark, landed, Warehouse(f"{root}/warehouse"), keep_daily=keep_daily)
    stream.run()
    return stream


def stream_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds in ``folder``, stream them into a history, return it."""
    return _stream_over_folder(spark, folder, keep_daily=False).history()


def stream_gmv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds in ``folder``, stream them, return the maintained daily GMV."""
    return _stream_over_folder(spark, folder, keep_daily=True).daily()


__all__ = ["HistoryStream", "stream_gmv_daily", "stream_history_load"]
