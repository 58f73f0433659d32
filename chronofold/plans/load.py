"""Loading jobs: land feeds, refresh feed states, load a day, replay, backfill.

Every job is idempotent and writes only its own partitions. There is no
multi-table transaction, so the order of writes carries the guarantee: the
history partition is written first and the new feed states are published last.
A crash in between leaves the previous states current, and rerunning the day
rebuilds the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.operators.facts import assemble_candidates
from chronofold.operators.quality import BLOCKING_CHECKS, GateThresholds, QualityGateFailed, quality_gate
from chronofold.operators.state import affected_by_item, affected_keys, fold_state, ingestion_days, state_as_of
from chronofold.operators.versions import (
    BROADCAST_KEYS,
    backfill_versions,
    complete_versions,
    latest_versions,
    new_versions,
    replay_versions,
    touched_since,
)
from chronofold.sources.tables import (
    COMPRESSION,
    Snapshot,
    as_date,
    changes_outweigh_copy,
    discard_snapshots_from,
    land_change_feed,
    mark_days,
    marked_days,
    newest_snapshot,
    path_exists,
    publish_snapshots,
    read_history,
    read_landed_feed,
    read_snapshot,
    remove_own_folder,
    remove_replaced_snapshots,
    scan_table,
    snapshot_parts,
    write_history_day,
    write_history_days,
    write_state_snapshot,
)
from chronofold.spec import (
    EXTRA_INFO_FEED,
    FACT_COLUMNS,
    GMV_FEEDS,
    HISTORY_SCHEMA,
    ITEM_FEED,
    ITEM_FEED_BY_ITEM,
    PURCHASE_FEED,
    VERSION_STATE,
    FeedSpec,
)

DateLike = dt.date | str
#: Every kind of state snapshot that a warehouse may hold.
STATE_NAMES = [s.name for s in (*GMV_FEEDS, ITEM_FEED_BY_ITEM, VERSION_STATE)]

#: While a day's history is written, the facts of so many later days are made.
DAYS_AHEAD = 3


def state_specs(item_key: str) -> tuple[FeedSpec, FeedSpec, FeedSpec]:
    """The feeds in their order, items under the key by which purchases find them."""
    return PURCHASE_FEED, ITEM_FEED if item_key == "purchase_id" else ITEM_FEED_BY_ITEM, EXTRA_INFO_FEED


@dataclass(frozen=True)
class Feeds:
    """The three GMV change feeds as DataFrames, wherever they are read from."""

    purchases: DataFrame
    items: DataFrame
    extras: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, names: tuple[str, str, str] = (
            "purchase_events", "item_events", "extra_info_events")) -> "Feeds":
        """Feeds stored as one Parquet table each, named after the feed."""
        return cls(*[scan_table(spark, f"{folder.rstrip('/')}/{n}.parquet") for n in names])

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str) -> "Feeds":
        """Feeds landed by :func:`land_change_feeds`, read with their declared schemas."""
        return cls(*[read_landed_feed(spark, s, f"{root.rstrip('/')}/{s.name}") for s in GMV_FEEDS])

    def by_spec(self, item_key: str = "purchase_id") -> list[tuple[DataFrame, FeedSpec]]:
        return list(zip((self.purchases, self.items, self.extras), state_specs(item_key)))

    def of_purchases(self, keys: DataFrame) -> "Feeds":
        """Only the rows of the purchases in ``keys``, cut before anything is ranked or joined."""
        keys = keys.select("purchase_id")
        return Feeds(*[f.join(keys, "purchase_id", "left_semi") for f in (self.purchases, self.items, self.extras)])

    def dealt_by_purchase(self) -> "Feeds":
        """All rows, each purchase's in one task. Daily states, versions and joins by purchase then
        need no further shuffle, but a purchase's events are moved before they are cut down."""
        return Feeds(*[f.repartition("purchase_id") for f in (self.purchases, self.items, self.extras)])

    def through(self, day: DateLike) -> "Feeds":
        d = F.lit(as_date(day)).cast("date")
        return Feeds(*[f.where(F.col("transaction_date") <= d) for f in (self.purchases, self.items, self.extras)])


@dataclass(frozen=True)
class Warehouse:
    """Where the history and the feed states live, and how its facts are made and stored.

    ``item_key`` says how a purchase finds its item: by ``purchase_id``, or by the
    ``prod_item_id`` in its header. Backfills, loads and replays of a warehouse all follow it.
    ``fmt`` is the file format of the history.
    """

    root: str
    item_key: str = "purchase_id"
    fmt: str = "parquet"
    history: str = field(init=False)
    states: str = field(init=False)
    loaded: str = field(init=False)
    rejected: str = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "history", f"{self.root.rstrip('/')}/history")
        object.__setattr__(self, "states", f"{self.root.rstrip('/')}/state")
        object.__setattr__(self, "loaded", f"{self.root.rstrip('/')}/_loaded_days")
        object.__setattr__(self, "rejected", f"{self.root.rstrip('/')}/_rejected_days")


@dataclass
class DayLoad:
    """The outcome of loading one day before its feed states are published."""

    day: dt.date
    rows_written: int
    snapshots: list[Snapshot]
    modes: dict[str, str]


# --------------------------------------------------------------------------- landing

def land_change_feeds(spark: SparkSession, feeds: Feeds, root: str) -> DataFrame:
    """Land the three feeds with their declared schemas, partitioned by ingestion
    day, and report the rows landed per ``(feed, day)`` from the written data."""
    parts = []
    for df, spec in feeds.by_spec():
        path = f"{root.rstrip('/')}/{spec.name}"
        land_change_feed(df, spec, path)
        parts.append(read_landed_feed(spark, spec, path)
                     .groupBy(F.lit(spec.name).alias("feed"), F.col(spec.day).alias("day"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("feed", "day")


# --------------------------------------------------------------------------- feed states

def refresh_feed_states(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike,
                        since: Sequence[Snapshot] = ()) -> tuple[list[Snapshot], dict[str, str]]:
    """Bring the three feed states to the end of ``day`` and write them as new,
    not yet published snapshots. Returns them and how each was made.

    When ``day`` is after the newest published snapshot, only rows in
    ``(snapshot day, day]`` are folded into it, skipped days included: their newest event per
    key is written beside the saved copy, or merged with it into a new copy once such changes
    have grown to half its size. Otherwise the state is rebuilt from all rows up to ``day``, so
    a rerun never sees the future. A feed with no rows yet has an empty state. With ``since``,
    the states go on from those snapshots, which need not be published yet.
    """
    d, given = as_date(day), {s.feed: s for s in since}

    def refresh(df: DataFrame, spec: FeedSpec) -> tuple[Snapshot, str]:
        newest = given.get(spec.name) or newest_snapshot(spark, wh.states, spec.name)
        if newest is None or d <= newest.state_date:
            return write_state_snapshot(state_as_of(df, spec, d), spec, wh.states, d), "rebuild"
        if changes_outweigh_copy(spark, newest):
            merged = fold_state(read_snapshot(spark, newest, spec), df, spec, newest.state_date, d)
            return write_state_snapshot(merged, spec, wh.states, d), "fold"
        since = df.where(F.col(spec.day) > F.lit(newest.state_date))
        return write_state_snapshot(state_as_of(since, spec, d), spec, wh.states, d, base=newest), "fold"

    # The three feeds are independent, so their snapshots are written as
    # concurrent Spark jobs from driver threads.
    with ThreadPoolExecutor(max_workers=len(GMV_FEEDS)) as pool:
        done = list(pool.map(lambda pair: refresh(*pair), feeds.by_spec(wh.item_key)))
    return [snap for snap, _ in done], {snap.feed: mode for snap, mode in done}


def feed_state_summary(spark: SparkSession, snapshots: list[Snapshot]) -> DataFrame:
    """One row per feed: ``(feed, state_date, keys)`` counted from the written snapshot."""
    specs = {s.name: s for s in (*GMV_FEEDS, ITEM_FEED_BY_ITEM)}
    parts = [spark.read.schema(specs[s.feed].schema).parquet(*snapshot_parts(spark, s))
             .agg(F.count_distinct(specs[s.feed].key).alias("keys"))
             .select(F.lit(s.feed).alias("feed"), F.lit(s.state_date).alias("state_date"), "keys")
             for s in snapshots]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_feed_state(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike) -> DataFrame:
    """Refresh and publish the three feed states at ``day``; the previous snapshot
    stays current until the new ones are completely written."""
    snaps, _ = refresh_feed_states(spark, feeds, wh, day)
    publish_snapshots(spark, wh.states, snaps)
    return feed_state_summary(spark, snaps)


# --------------------------------------------------------------------------- daily load

@dataclass
class DayFacts:
    """What a day's load takes from the feeds: the new feed states and the candidate facts, and
    whether these are ``few`` enough to be sent to every task that looks them up."""

    day: dt.date
    snapshots: list[Snapshot]
    modes: dict[str, str]
    candidates: DataFrame
    few: bool


def _day_facts(spark: SparkSession, feeds: Feeds, wh: Warehouse, d: dt.date, snaps: list[Snapshot], modes: dict[str, str]) -> DayFacts:
    """The day's candidate facts from its feed states, made once for the diff and the anchor lookup.
    Few touched keys are sent to the states, which then stay in place."""
    header, item, extra = [(snap, spec) for snap, (_, spec) in zip(snaps, feeds.by_spec(wh.item_key))]
    by_purchase = wh.item_key == "purchase_id"
    if by_purchase:
        affected = affected_keys(feeds.purchases, feeds.items, feeds.extras, d)
    else:
        affected = affected_by_item(feeds.purchases, feeds.items, feeds.extras, read_snapshot(spark, *header), d)
    affected = affected.localCheckpoint()
    few = affected.count() <= BROADCAST_KEYS
    affected = F.broadcast(affected) if few else affected
    states = [read_snapshot(spark, *header, affected), read_snapshot(spark, *item, affected if by_purchase else None),
              read_snapshot(spark, *extra, affected)]
    candidates = assemble_candidates(*states, affected, wh.item_key).select(*FACT_COLUMNS).localCheckpoint()
    return DayFacts(d, snaps, modes, candidates, few)


def _facts_by_day(spark: SparkSession, feeds: Feeds, wh: Warehouse, days: Sequence[dt.date]) -> Iterator[DayFacts]:
    """Each day's states and candidates in the order of ``days``.

    They follow from the feeds alone, so those of the next :data:`DAYS_AHEAD` days are made while
    the caller still writes a day's history.
    """
    def states(d: dt.date, before: Future | None) -> tuple[list[Snapshot], dict[str, str]]:
        return refresh_feed_states(spark, feeds, wh, d, before.result()[0] if before else ())

    def facts(d: dt.date, made: Future) -> DayFacts:
        return _day_facts(spark, feeds, wh, d, *made.result())

    with ThreadPoolExecutor(1) as refreshing, ThreadPoolExecutor(DAYS_AHEAD) as assembling:
        last, waiting = None, deque()
        for d in days:
            last = refreshing.submit(states, d, last)
            waiting.append(assembling.submit(facts, d, last))
            if len(waiting) > DAYS_AHEAD:
                yield waiting.popleft().result()
        while waiting:
            yield waiting.popleft().result()


def _write_day(spark: SparkSession, wh: Warehouse, facts: DayFacts, history: DataFrame | None = None, into: str | None = None) -> DayLoad:
    stored = history if history is not None else _versions_before(spark, wh, facts.day)
    keys = facts.candidates.select("purchase_id")
    # The day's folder is replaced while earlier days are read: the partition filter
    # keeps the two apart, so no staging copy is needed.
    rows = new_versions(facts.candidates, stored, facts.day, keys=F.broadcast(keys) if facts.few else keys)
    written = write_history_day(spark, rows, into or wh.history, facts.day, wh.fmt)
    return DayLoad(facts.day, written, facts.snapshots, facts.modes)


def load_day(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike,
             history: DataFrame | None = None, into: str | None = None) -> DayLoad:
    """Refresh states, assemble the day's candidates, diff them against the stored
    history before ``day`` and replace that day's history partition.

    ``history`` is the stored history to diff against (by default the warehouse's
    own). With ``into`` the day goes to that folder and the history stays as it is.
    The new states are written but not published.
    """
    [facts] = _facts_by_day(spark, feeds, wh, [as_date(day)])
    return _write_day(spark, wh, facts, history, into)


def daily_load(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike,
               history: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Idempotent load of one ingestion day.

    Returns the rows now stored for ``day`` and how many were written. Running the
    same day twice gives the same rows; rows of ``day`` or later already stored
    never change the result. States are published only after the history write.
    """
    result = load_day(spark, feeds, wh, day, history)
    publish_snapshots(spark, wh.states, result.snapshots)
    return day_rows(spark, wh, result.day), result.rows_written


def daily_loads(spark: SparkSession, feeds: Feeds, wh: Warehouse, days: Sequence[DateLike]) -> int:
    """Load several days in rising order, each as :func:`daily_load` does and against the history
    written so far. Returns the rows written."""
    written = 0
    for facts in _facts_by_day(spark, feeds, wh, sorted({as_date(d) for d in days})):
        result = _write_day(spark, wh, facts)
        publish_snapshots(spark, wh.states, result.snapshots)
        written += result.rows_written
    return written


def _stored(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_history(spark, wh.history, fmt=wh.fmt)


def _retire_version_state(spark: SparkSession, wh: Warehouse, start: DateLike) -> None:
    """Retire snapshots of latest versions dated ``start`` or later. Whatever writes the history
    from that day on calls this first, so that a crash in between leaves no snapshot behind that
    the history contradicts."""
    if path_exists(spark, f"{wh.states}/{VERSION_STATE.name}"):
        discard_snapshots_from(spark, wh.states, [VERSION_STATE.name], start)


def _versions_before(spark: SparkSession, wh: Warehouse, day: dt.date) -> DataFrame:
    """Stored versions that hold each purchase's latest one before ``day``: the newest snapshot of
    latest versions and the days since, or the whole history. Snapshots from ``day`` on are
    retired, as the load is about to change what they say."""
    _retire_version_state(spark, wh, day)
    snapshot, history = newest_snapshot(spark, wh.states, VERSION_STATE.name), _stored(spark, wh)
    if snapshot is None:
        return history
    later = history.where(F.col("transaction_date") > F.lit(snapshot.state_date))
    return read_snapshot(spark, snapshot, VERSION_STATE).unionByName(later)


def refresh_version_state(spark: SparkSession, wh: Warehouse, day: DateLike, history: DataFrame | None = None) -> DataFrame:
    """Bring the snapshot of each purchase's latest version to the end of ``day`` and publish it.

    The newest snapshot before ``day`` is carried forward with the versions stored since; without
    one, the whole history up to ``day`` is ranked. Returns the snapshot's rows with ``state_date``.
    """
    d = as_date(day)
    rows = (history if history is not None else _stored(spark, wh)).where(F.col("transaction_date") <= F.lit(d))
    newest = newest_snapshot(spark, wh.states, VERSION_STATE.name, before=d)
    if newest is not None:
        rows = read_snapshot(spark, newest, VERSION_STATE).unionByName(
            rows.where(F.col("transaction_date") > F.lit(newest.state_date)).select(*VERSION_STATE.columns))
    snapshot = write_state_snapshot(latest_versions(rows), VERSION_STATE, wh.states, d)
    publish_snapshots(spark, wh.states, [snapshot])
    return read_snapshot(spark, snapshot, VERSION_STATE).withColumn("state_date", F.lit(d))


def retire_state_snapshots(spark: SparkSession, feeds: Feeds, wh: Warehouse, days: Sequence[DateLike]) -> DataFrame:
    """Bring the feed states to each of ``days`` in rising order, then delete the snapshots that
    newer ones have replaced.

    One row per feed and day: ``feed``, ``state_date``, ``keys`` (rows that the day's snapshot
    held) and ``kept`` (whether it can still be read).
    """
    made = []
    for day in days:
        snapshots, _ = refresh_feed_states(spark, feeds, wh, day)
        publish_snapshots(spark, wh.states, snapshots)
        keys = {r.feed: r["keys"] for r in feed_state_summary(spark, snapshots).collect()}
        made += [(s, keys[s.feed]) for s in snapshots]
    gone = {s for name in {s.feed for s, _ in made} for s in remove_replaced_snapshots(spark, wh.states, name)}
    return spark.createDataFrame([(s.feed, s.state_date, n, s not in gone) for s, n in made],
                                 "feed string, state_date date, keys bigint, kept boolean")


def day_rows(spark: SparkSession, wh: Warehouse, day: DateLike) -> DataFrame:
    return _stored(spark, wh).where(F.col("transaction_date") == F.lit(as_date(day)))


def gated_daily_load(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike,
                     history: DataFrame | None = None,
                     limits: GateThresholds = GateThresholds()) -> tuple[DataFrame, bool]:
    """Load a day, gate the resulting history, and publish only when it passes.

    The gate runs on the stored history with the new day's rows, which wait in a folder of
    their own until they pass. On a blocking failure its gate report is stored and nothing else
    changes: the feed states are not published, and a day that was published before keeps its
    rows. Until a day that was never published passes, later days raise
    :class:`QualityGateFailed`. Returns the gate's rows (materialised) and the verdict.
    """
    standing = [x for x in rejected_days(spark, wh) if x < as_date(day)]
    if standing:
        raise QualityGateFailed(f"{day} is refused until {standing[0]} passes its gate")
    outcome = _gated_load(spark, feeds, wh, day, history, limits)
    return spark.createDataFrame(outcome.gate, GATE_SCHEMA), outcome.passed


@dataclass(frozen=True)
class GatedDay:
    """A loaded day's gate rows and how many versions it had."""

    gate: list
    versions: int

    @property
    def failed(self) -> list[str]:
        """The blocking checks that failed, in the gate's order."""
        return [r["check"] for r in self.gate if r["check"] in BLOCKING_CHECKS and not r["ok"]]

    @property
    def passed(self) -> bool:
        return not self.failed


GATE_SCHEMA = "check string, severity string, violations bigint, ok boolean"


def _gated_load(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: DateLike, history: DataFrame | None,
                limits: GateThresholds) -> GatedDay:
    staging = _staging_folder(wh, "gate")
    result = load_day(spark, feeds, wh, day, history, into=staging)
    staged = read_history(spark, staging, fmt=wh.fmt)
    stored = history if history is not None else _stored(spark, wh)
    with_day = stored.where(F.col("transaction_date") != F.lit(result.day)).unionByName(staged)
    outcome = GatedDay(quality_gate(with_day, result.day, limits).collect(), result.rows_written)
    if outcome.passed:
        write_history_day(spark, staged, wh.history, result.day, wh.fmt)
        publish_snapshots(spark, wh.states, result.snapshots)
        mark_loaded(spark, wh, result.day)
    else:
        _reject(spark, wh, result.day, outcome)
    remove_own_folder(spark, staging)
    return outcome


def _reject(spark: SparkSession, wh: Warehouse, day: dt.date, outcome: GatedDay) -> None:
    """Store a failed day's gate report and record that the day stands rejected."""
    spark.createDataFrame(outcome.gate, GATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(_report_folder(wh, day))
    mark_days(spark, wh.rejected, [day])


def _report_folder(wh: Warehouse, day: DateLike) -> str:
    return f"{wh.root.rstrip('/')}/gate_reports/day={as_date(day).isoformat()}"


def gate_report(spark: SparkSession, wh: Warehouse, day: DateLike) -> DataFrame:
    """The stored gate rows of a day that was rejected."""
    return scan_table(spark, _report_folder(wh, day))


def rejected_days(spark: SparkSession, wh: Warehouse) -> list[dt.date]:
    """Days that failed their gate and have not passed it since."""
    return sorted(set(marked_days(spark, wh.rejected)) - set(marked_days(spark, wh.loaded)))


def gated_catch_up(spark: SparkSession, feeds: Feeds, wh: Warehouse,
                   limits: GateThresholds = GateThresholds()) -> DataFrame:
    """Load every ingestion day after the last published one, each behind its gate.

    The first day that fails is rejected and ends the run; later days are refused. A run on
    mended feeds takes up at the rejected day. One row per ingestion day: ``day``, ``status``,
    ``versions`` and ``failed_checks``.

    The open days' versions come from one plan, which gives the rows of loading them one by
    one. A row that breaks a blocking rule stays broken on later days, so the first failing day is
    found by halving: a few gate runs serve any number of days.
    """
    counted = _stored(spark, wh).groupBy("transaction_date").count()
    versions = {r["transaction_date"]: r["count"] for r in counted.collect()}
    days, published = [r.day for r in ingestion_days(feeds.by_spec()).collect()], marked_days(spark, wh.loaded)
    late = [d for d in days if published and d < published[-1] and d not in published]
    if late:
        raise ValueError(f"{late[0]} landed after later days were published: replay from that day first")
    waiting = [d for d in days if not published or d > published[-1]]
    good, gate = waiting, GatedDay([], 0)
    if waiting:
        staging = _staging_folder(wh, "catch-up")
        before = _stored(spark, wh).where(F.col("transaction_date") < F.lit(waiting[0]))
        staged = _stage(spark, replay_versions(feeds.purchases, feeds.items, feeds.extras, before, waiting[0],
                                               item_key=wh.item_key), staging)
        versions |= {r["transaction_date"]: r["count"] for r in staged.groupBy("transaction_date").count().collect()}
        whole = before.unionByName(staged)

        def gated(day: dt.date) -> GatedDay:
            known = whole.where(F.col("transaction_date") <= F.lit(day))
            return GatedDay(quality_gate(known, day, limits).collect(), versions.get(day, 0))

        gate, passes, fails = gated(waiting[-1]), 0, len(waiting) - 1
        if not gate.passed:
            while passes < fails:
                middle = (passes + fails) // 2
                tried = gated(waiting[middle])
                if tried.passed:
                    passes = middle + 1
                else:
                    gate, fails = tried, middle
            good = waiting[:fails]
        if good:
            _retire_version_state(spark, wh, waiting[0])
            write_history_days(spark, staged.where(F.col("transaction_date") <= F.lit(good[-1])), wh.history, waiting[0], wh.fmt)
            publish_snapshots(spark, wh.states, refresh_feed_states(spark, feeds, wh, good[-1])[0])
            mark_days(spark, wh.loaded, good)
        if not gate.passed:
            _reject(spark, wh, waiting[len(good)], gate)
        remove_own_folder(spark, staging)
    done = {*published, *good}
    rejected = None if gate.passed else waiting[len(good)]
    rows = [(d, "published", versions.get(d, 0), []) if d in done
            else (d, "rejected", gate.versions, gate.failed) if d == rejected else (d, "refused", None, None) for d in days]
    return spark.createDataFrame(rows, "day date, status string, versions bigint, failed_checks array<string>")


def require_published(outcome: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` when a catch-up rejected a day; schedulers call this last."""
    rejected = outcome.where("status = 'rejected'").first()
    if rejected is not None:
        raise QualityGateFailed(f"{rejected.day} failed {', '.join(rejected.failed_checks)}; later days are refused")


def mark_loaded(spark: SparkSession, wh: Warehouse, day: DateLike) -> None:
    """Record that a day passed its gate and is published."""
    mark_days(spark, wh.loaded, [day])


# --------------------------------------------------------------------------- backfill and replay

def backfill_history(spark: SparkSession, feeds: Feeds, wh: Warehouse) -> tuple[DataFrame, int]:
    """Build the whole history from the feeds in one plan and write it partitioned
    by ingestion day; returns the stored rows and the count written.

    A stored history is replaced as a whole: days that no longer get rows are emptied, and
    feed-state snapshots are retired, as the feeds behind them may have changed."""
    rows = backfill_versions(feeds.purchases, feeds.items, feeds.extras, wh.item_key, complete=False)
    _retire_version_state(spark, wh, dt.date.min)
    n, _ = write_history_days(spark, rows, wh.history, dt.date.min, wh.fmt, complete_versions)
    if path_exists(spark, wh.states):
        discard_snapshots_from(spark, wh.states, STATE_NAMES, dt.date.min)
    return _stored(spark, wh), n


def replay_from_day(spark: SparkSession, feeds: Feeds, wh: Warehouse, start: DateLike,
                    history: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Recompute ``start`` and every later day from the feeds.

    Each purchase continues from its last stored version before ``start``; later
    versions are renumbered. Partitions dated ``start`` or later are replaced, and
    those that come out empty are cleared; earlier partitions are not touched.
    Feed-state snapshots dated ``start`` or later are retired, because the input
    behind them may have changed.
    """
    s = as_date(start)
    stored = history if history is not None else _stored(spark, wh)
    touched = touched_since(feeds.purchases, feeds.items, feeds.extras, s, wh.item_key).persist(StorageLevel.MEMORY_AND_DISK)
    _retire_version_state(spark, wh, s)
    try:
        rows = replay_versions(feeds.purchases, feeds.items, feeds.extras, stored, s, touched, wh.item_key, complete=False,
                               few=touched.count() <= BROADCAST_KEYS)
        # Only days before ``start`` are read and only later ones replaced, once all are written,
        # so no staging copy is needed.
        n, _ = write_history_days(spark, rows, wh.history, s, wh.fmt, complete_versions)
    finally:
        touched.unpersist()
    discard_snapshots_from(spark, wh.states, STATE_NAMES, s)
    return _stored(spark, wh).where(F.col("transaction_date") >= F.lit(s)), n


def _staging_folder(wh: Warehouse, label: str) -> str:
    """A new folder, unique to this run, for rows staged before a replace."""
    return f"{wh.root.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex[:12]}"


def _stage(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a staging folder made by this run and read them back.

    A catch-up gates the rows before it stores them, so they are
    materialised first; this also cuts the lineage, so a lost executor does not
    recompute the whole plan. The caller removes the folder once it is copied.
    """
    rows.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return scan_table(spark, path, HISTORY_SCHEMA)
