"""Reading and writing the tables: feeds, the history and feed-state snapshots.

Layout under a warehouse root (every path is an argument, nothing is fixed):

* ``history/transaction_date=YYYY-MM-DD/`` - the GMV history, one folder per
  ingestion day. A load replaces only its own day's folder.
* ``state/<feed>/state_date=YYYY-MM-DD/run=<id>/`` - feed-state snapshots. Each
  write goes to a fresh folder, so the snapshot being read is never touched. A
  snapshot may hold only the keys that changed; ``_parts`` then names the folders
  that hold the rest.
* ``state/_published/`` - an append-only log of published and discarded
  snapshots. A snapshot is readable only once its publish row exists, so a
  crash mid-write can never expose a partial state.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.functions.columns import utc_date
from chronofold.operators.state import latest_state
from chronofold.spec import HISTORY_SCHEMA, FeedSpec

DateLike = dt.date | str
#: Packs the hashes in history rows to half their length, which the default codec cannot.
COMPRESSION = "zstd"


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# --------------------------------------------------------------------------- file system

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created itself during the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session. Callers that run without one (local tests) set
    it before calling; this function never invents a machine-local folder.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return ckpt.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# --------------------------------------------------------------------------- scans

def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table in the configured format, with a declared schema when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_optional_table(spark: SparkSession, path: str, schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """Like :func:`scan_table`, but a table that does not exist yet reads as empty."""
    if path_exists(spark, path):
        return scan_table(spark, path, schema, fmt)
    return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str, schema: T.StructType = HISTORY_SCHEMA,
                 fmt: str = "parquet") -> DataFrame:
    """The day-partitioned history with its contract schema; empty if absent."""
    df = scan_optional_table(spark, path, schema, fmt)
    return df.select(*[f.name for f in schema.fields])


# --------------------------------------------------------------------------- landing feeds

def conform_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cast a raw feed to its declared schema. A NULL ingestion day becomes the UTC
    date of the event timestamp; every row is kept, NULLs and odd text included."""
    cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return cast.withColumn(spec.day, F.coalesce(F.col(spec.day), utc_date(cast, spec.ts)))


def land_change_feed(df: DataFrame, spec: FeedSpec, path: str) -> None:
    """Write a feed partitioned by ingestion day; rewriting a day replaces only it.

    The rows are rebalanced on the day: adaptive execution splits a large day over
    several writers and packs small days together, so files stay near the
    advisory partition size whatever the volume.
    """
    rows = conform_feed(df, spec).hint("rebalance", spec.day)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(spec.day).parquet(path, compression=COMPRESSION))


def read_landed_feed(spark: SparkSession, spec: FeedSpec, path: str) -> DataFrame:
    """A landed feed read back with its declared schema, in declared column order."""
    return scan_table(spark, path, spec.schema).select(*spec.columns)


# --------------------------------------------------------------------------- history writes

def _ordered_for_write(df: DataFrame) -> DataFrame:
    """Rebalance on the day (large days split, small days packed by adaptive
    execution) and sort by purchase and version within each file."""
    return (df.hint("rebalance", "transaction_date")
            .sortWithinPartitions("transaction_date", "purchase_id", "version_number"))


def write_history_days(spark: SparkSession, df: DataFrame, path: str,
                       clear_from: DateLike | None = None, fmt: str = "parquet",
                       complete: Callable[[DataFrame], DataFrame] | None = None) -> tuple[int, list[dt.date]]:
    """Replace the history's day partitions present in ``df``; every other day is
    left untouched. With ``clear_from``, stored days on or after it that get no
    rows are emptied. Returns the rows written and their days.

    Files follow the data volume of each day and are sorted by purchase and
    version, which keeps per-purchase reads to few row groups. The count and the
    days are observed during the write, so ``df`` is computed once. Columns that
    ``df`` still lacks are added by ``complete`` once the rows are dealt to their files.
    """
    obs = Observation("history_write")
    # Observed above the exchange: adaptive execution drops an empty stage, and
    # with it any observation placed below.
    ordered = _ordered_for_write(df)
    rows = complete(ordered) if complete else ordered
    observed = rows.select(*HISTORY_SCHEMA.fieldNames()).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.collect_set("transaction_date").alias("days"))
    (observed
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("transaction_date").format(fmt).option("compression", COMPRESSION).save(path))
    metrics = obs.get
    written = sorted(as_date(d) for d in (metrics.get("days") or []))
    if clear_from is not None:
        for d in list_partition_days(spark, path, "transaction_date"):
            if d >= as_date(clear_from) and d not in written:
                clear_day(spark, path, d, fmt)
    return int(metrics.get("rows") or 0), written


def write_history_day(spark: SparkSession, df: DataFrame, path: str, day: DateLike, fmt: str = "parquet") -> int:
    """Replace exactly one day's partition with ``df`` (which may be empty) and
    return the number of rows written, observed during the write."""
    obs = Observation("day_write")
    body = df.select(*[c for c in HISTORY_SCHEMA.fieldNames() if c != "transaction_date"])
    (body.observe(obs, F.count(F.lit(1)).alias("rows")).sortWithinPartitions("purchase_id")
     .write.mode("overwrite").format(fmt).option("compression", COMPRESSION).save(day_folder(path, day)))
    return int(obs.get.get("rows") or 0)


def clear_day(spark: SparkSession, path: str, day: DateLike, fmt: str = "parquet") -> None:
    """Empty one day's partition by overwriting it with no rows."""
    schema = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "transaction_date"])
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").format(fmt).save(day_folder(path, day))


def day_folder(path: str, day: DateLike, column: str = "transaction_date") -> str:
    return f"{path.rstrip('/')}/{column}={as_date(day).isoformat()}"


def list_partition_days(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """Partition values of a day-partitioned table, read from folder names only."""
    out = []
    for name in list_dirs(spark, path):
        if name.startswith(f"{column}="):
            try:
                out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


# --------------------------------------------------------------------------- state snapshots

@dataclass(frozen=True)
class Snapshot:
    feed: str
    state_date: dt.date
    path: str


#: Lists the folders of a snapshot that adds to an earlier one, relative to the feed's folder.
PARTS_FILE = "_parts"
#: Snapshot folders that this process wrote; only these may be removed again.
_written_here: set[str] = set()


def write_state_snapshot(state: DataFrame, spec: FeedSpec, state_root: str, day: DateLike,
                         base: Snapshot | None = None) -> Snapshot:
    """Write a feed state to a fresh snapshot folder. It is not readable as the
    current state until :func:`publish_snapshots` records it.

    With ``base``, ``state`` holds only the keys that changed since that snapshot, and what is
    written follows their number; the base's folders stay part of the new snapshot.
    """
    run = uuid.uuid4().hex[:12]
    folder = f"{_snapshot_folder(state_root, spec.name, as_date(day))}/run={run}"
    state.select(*spec.columns).write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
    if base is not None:
        feed_root = f"{state_root.rstrip('/')}/{spec.name}/"
        names = [p.removeprefix(feed_root) for p in [*snapshot_parts(state.sparkSession, base), folder]]
        _write_text(state.sparkSession, f"{folder}/{PARTS_FILE}", "\n".join(names))
    _written_here.add(folder)
    return Snapshot(spec.name, as_date(day), folder)


def snapshot_parts(spark: SparkSession, snapshot: Snapshot) -> list[str]:
    """The folders that make up a snapshot, the last whole copy first."""
    listed = f"{snapshot.path}/{PARTS_FILE}"
    if not path_exists(spark, listed):
        return [snapshot.path]
    feed_root = snapshot.path.rsplit("/state_date=", 1)[0]
    return [f"{feed_root}/{name}" for name in _read_text(spark, listed).splitlines()]


def changes_outweigh_copy(spark: SparkSession, snapshot: Snapshot) -> bool:
    """Whether the changes since a snapshot's last whole copy take over half as many bytes as that copy.

    Writing a whole copy then, and only then, keeps all writing in proportion to the changes and
    reading within one and a half times the state.
    """
    whole, *changes = [_bytes_under(spark, part) for part in snapshot_parts(spark, snapshot)]
    return 2 * sum(changes) > whole


def _snapshot_folder(state_root: str, feed: str, day: dt.date) -> str:
    return f"{state_root.rstrip('/')}/{feed}/state_date={day.isoformat()}"


def _log_folder(state_root: str, feed: str) -> str:
    return f"{state_root.rstrip('/')}/_published/{feed}"


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    out.write(text.encode())
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _bytes_under(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def publish_snapshots(spark: SparkSession, state_root: str, snapshots: Iterable[Snapshot]) -> None:
    """Make written snapshots current. Each publish is an empty marker file whose
    name records the day, a sequence number and the snapshot's run folder, so the
    log is read by listing one folder, without running a job."""
    seq = time.time_ns()
    for s in snapshots:
        run = s.path.rstrip("/").rsplit("run=", 1)[1]
        _touch(spark, f"{_log_folder(state_root, s.feed)}/publish__{s.state_date.isoformat()}__{seq}__{run}")


def discard_snapshots_from(spark: SparkSession, state_root: str, feeds: Iterable[str], day: DateLike) -> None:
    """Retire every published snapshot dated ``day`` or later, for the given feeds."""
    seq = time.time_ns()
    for f in feeds:
        _touch(spark, f"{_log_folder(state_root, f)}/discard__{as_date(day).isoformat()}__{seq}")


def _markers(spark: SparkSession, state_root: str, feed: str) -> list[list[str]]:
    fs, p = _fs_path(spark, _log_folder(state_root, feed))
    if not fs.exists(p):
        return []
    return [st.getPath().getName().split("__") for st in fs.listStatus(p) if st.isFile()]


def newest_snapshot(spark: SparkSession, state_root: str, feed: str, before: DateLike | None = None) -> Snapshot | None:
    """The newest published snapshot of a feed that no later discard retired, optionally of those dated before a day."""
    marks = _markers(spark, state_root, feed)
    discards = [(dt.date.fromisoformat(m[1]), int(m[2])) for m in marks if m[0] == "discard"]
    live = [(dt.date.fromisoformat(m[1]), int(m[2]), m[3]) for m in marks if m[0] == "publish"]
    removed = {m[3] for m in marks if m[0] == "remove"}
    live = [x for x in live if x[2] not in removed and not any(x[0] >= d and s > x[1] for d, s in discards)]
    if before is not None:
        live = [x for x in live if x[0] < as_date(before)]
    if not live:
        return None
    day, _, run = max(live)
    return Snapshot(feed, day, f"{_snapshot_folder(state_root, feed, day)}/run={run}")


def remove_replaced_snapshots(spark: SparkSession, state_root: str, feed: str) -> list[Snapshot]:
    """Retire a feed's published snapshots that a newer published one has replaced, and delete
    their folders unless a remaining snapshot still builds on them.

    Only snapshots that this process wrote are touched. Each is struck off the log first, so a
    reader never picks a folder that is going away. Returns what was retired.
    """
    current = newest_snapshot(spark, state_root, feed)
    if current is None:
        return []
    marks = _markers(spark, state_root, feed)
    struck = {m[3] for m in marks if m[0] == "remove"}
    published = {m[3]: Snapshot(feed, as_date(m[1]), f"{_snapshot_folder(state_root, feed, as_date(m[1]))}/run={m[3]}")
                 for m in marks if m[0] == "publish"}
    ours = {run: s for run, s in published.items() if s.path in _written_here}
    replaced = {run: s for run, s in ours.items() if run not in struck and s.path != current.path}
    for run, old in replaced.items():
        _touch(spark, f"{_log_folder(state_root, feed)}/remove__{old.state_date.isoformat()}__{time.time_ns()}__{run}")
    needed = {part for run, s in published.items() if run not in struck and run not in replaced
              for part in snapshot_parts(spark, s)}
    for old in ours.values():
        if old.path not in needed:
            remove_own_folder(spark, old.path)
            _written_here.discard(old.path)
    return list(replaced.values())


def read_snapshot(spark: SparkSession, snapshot: Snapshot, spec: FeedSpec, keys: DataFrame | None = None) -> DataFrame:
    """A snapshot's rows, one per key. Where it is made of a copy and later changes, the newest
    event of each key wins; ``keys`` then cuts the rows before they are compared."""
    parts = snapshot_parts(spark, snapshot)
    rows = spark.read.schema(spec.schema).parquet(*parts).select(*spec.columns)
    if len(parts) == 1:
        return rows
    if keys is not None:
        rows = rows.join(keys.select(spec.key), spec.key, "left_semi").select(*spec.columns)
    return latest_state(rows, spec)


def mark_days(spark: SparkSession, folder: str, days: Iterable[DateLike]) -> None:
    """Record days as done with one empty marker file each (idempotent)."""
    for d in days:
        fs, p = _fs_path(spark, f"{folder.rstrip('/')}/{as_date(d).isoformat()}")
        if not fs.exists(p):
            fs.create(p, False).close()


def marked_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """Days recorded by :func:`mark_days`, read by listing the folder."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        try:
            out.append(dt.date.fromisoformat(st.getPath().getName()))
        except ValueError:
            continue
    return sorted(out)
