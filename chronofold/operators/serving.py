"""Serving queries over the version history: current and as-of views, daily GMV,
restatement audits and listings.

As-of always follows the same order of steps: cut on system time
(``transaction_date <= A``), pick each purchase's top version, and only then
filter on business columns. Filtering first would bring superseded versions back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.functions.columns import top_one
from chronofold.operators.versions import latest_version_order, latest_versions, version_rank_columns
from chronofold.spec import HISTORY_COLUMNS

DateLike = dt.date | str


def _d(x: DateLike) -> Column:
    return F.lit(x).cast("date")


DAILY_COLUMNS = ("gmv_date", "subsidiary", "gmv_amount")
AUDIT_COLUMNS = ("gmv_amount", "gmv_date", "subsidiary", "change_reason")


def current_snapshot(history: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """The current view: the highest version of every purchase (all 29 columns
    unless fewer are asked for)."""
    return latest_versions(history, columns)


def snapshot_as_of(history: DataFrame, as_of: DateLike, columns=HISTORY_COLUMNS) -> DataFrame:
    """The history as known at the end of ``as_of``: top version among rows dated
    on or before it. The date cut is a partition filter on a day-partitioned table."""
    return latest_versions(history.where(F.col("transaction_date") <= _d(as_of)), columns)


def gmv_daily(snapshot: DataFrame) -> DataFrame:
    """GMV per release day and subsidiary over one row per purchase.

    Rows without a GMV date are left out; a refunded purchase still counts, adding
    0.00. Subsidiary text is grouped exactly as stored.
    """
    return (snapshot.where(F.col("gmv_date").isNotNull())
            .groupBy(F.col("gmv_date").alias("date"), "subsidiary")
            .agg(F.sum("gmv_amount").alias("gmv"), F.count(F.lit(1)).alias("purchases"))
            .orderBy("date", "subsidiary"))


def gmv_daily_by_subsidiary(history: DataFrame) -> DataFrame:
    """Current daily GMV by subsidiary."""
    return gmv_daily(current_snapshot(history, DAILY_COLUMNS))


def gmv_daily_as_of(history: DataFrame, as_of: DateLike) -> DataFrame:
    """Daily GMV by subsidiary as it was known at the end of ``as_of``."""
    return gmv_daily(snapshot_as_of(history, as_of, DAILY_COLUMNS))


def gmv_monthly_as_of(history: DataFrame, as_of: DateLike) -> DataFrame:
    """GMV per release month and subsidiary as known at the end of ``as_of``: the
    month-end close view, on the same cut-pick-filter as-of as the daily one."""
    snap = snapshot_as_of(history, as_of, DAILY_COLUMNS)
    return (snap.where(F.col("gmv_date").isNotNull())
            .groupBy(F.trunc("gmv_date", "month").alias("month"), "subsidiary")
            .agg(F.sum("gmv_amount").alias("gmv"), F.count(F.lit(1)).alias("purchases"))
            .orderBy("month", "subsidiary"))


def gmv_total(history: DataFrame, empty_as_zero: bool = False) -> DataFrame:
    """Total current GMV over every purchase, with or without a GMV date."""
    total = F.sum("gmv_amount")
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast("decimal(28,2)"))
    return current_snapshot(history, ("gmv_amount",)).agg(total.alias("gmv"))


def gmv_period_as_of(history: DataFrame, cutoffs: Sequence[DateLike], start: DateLike,
                     end: DateLike) -> DataFrame:
    """One business period's daily GMV as seen from several knowledge dates.

    One scan serves every cutoff: each row is tagged with the cutoffs that can see
    it (a small literal list, not a join), the top version is picked per
    ``(as_of, purchase)``, and only then is the period applied.
    """
    tags = F.array(*[_d(c) for c in cutoffs])
    wanted = ["purchase_id", *version_rank_columns(DAILY_COLUMNS)]
    tagged = history.select(*wanted, "transaction_date").withColumn(
        "as_of", F.explode(F.filter(tags, lambda a: a >= F.col("transaction_date"))))
    top = top_one(tagged, ["as_of", "purchase_id"], latest_version_order(DAILY_COLUMNS))
    return (top.where(F.col("gmv_date").isNotNull())
            .groupBy("as_of", F.col("gmv_date").alias("date"), "subsidiary")
            .agg(F.sum("gmv_amount").alias("gmv"), F.count(F.lit(1)).alias("purchases"))
            .where(F.col("date").between(_d(start), _d(end)))
            .orderBy("as_of", "date", "subsidiary"))


def restatement_audit(history: DataFrame, before: DateLike) -> DataFrame:
    """Purchases whose GMV amount, date or subsidiary differ between the snapshot
    at ``before`` and now, with amounts, delta and the latest version's reasons.

    Both sides come from one aggregation per purchase (``max_by`` over the version
    order, once unrestricted and once restricted to rows known by ``before``), so
    the history is scanned and shuffled once and no join is needed.
    """
    rank = F.struct(*[F.col(c) for c in version_rank_columns(AUDIT_COLUMNS)])
    side = F.struct("gmv_amount", "gmv_date", "subsidiary", "change_reason")
    known = F.col("transaction_date") <= _d(before)
    per_purchase = history.groupBy("purchase_id").agg(
        F.max_by(side, rank).alias("a"),
        F.max_by(side, F.when(known, rank)).alias("b"),
    )
    b, a = F.col("b"), F.col("a")
    changed = ((~b["gmv_amount"].eqNullSafe(a["gmv_amount"]))
               | (~b["gmv_date"].eqNullSafe(a["gmv_date"]))
               | (~b["subsidiary"].eqNullSafe(a["subsidiary"])))
    zero = F.lit(0).cast("decimal(18,2)")
    gmv_before = F.coalesce(b["gmv_amount"], zero)
    gmv_after = F.coalesce(a["gmv_amount"], zero)
    return (per_purchase.where(changed).select(
        "purchase_id",
        b["gmv_date"].alias("gmv_date_before"), a["gmv_date"].alias("gmv_date_after"),
        b["subsidiary"].alias("subsidiary_before"), a["subsidiary"].alias("subsidiary_after"),
        gmv_before.alias("gmv_before"), gmv_after.alias("gmv_after"),
        (gmv_after - gmv_before).alias("delta"),
        a["change_reason"].alias("latest_reason"),
    ).orderBy("purchase_id"))


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def history_listing(history: DataFrame, limit: int | None = None) -> DataFrame:
    """Every stored version with its type, amount, flags and reasons, by purchase
    and version. ``limit`` shows only the first rows of that order (a report
    preview); by default every row is listed."""
    return _limited(history.select(
        "purchase_id", F.col("version_number").alias("v"), F.col("transaction_date").alias("ingested_on"),
        "version_type", "subsidiary", "gmv_date", "gmv_amount",
        F.col("is_gmv_eligible").alias("eligible"), F.col("purchase_status").alias("status"),
        F.col("is_complete").alias("complete"), "change_reason",
    ).orderBy("purchase_id", "v", "ingested_on", "version_type", "gmv_amount"), limit)


def current_listing(history: DataFrame) -> DataFrame:
    """One row per purchase: its current GMV and the reason it earns none."""
    listed = ("version_number", "subsidiary", "gmv_date", "gmv_amount", "purchase_status", "gmv_ineligibility_reason")
    return current_snapshot(history, listed).select(
        "purchase_id", F.col("version_number").alias("v"), "subsidiary", "gmv_date", "gmv_amount",
        F.col("purchase_status").alias("status"), F.col("gmv_ineligibility_reason").alias("why_not"),
    ).orderBy("purchase_id")


def daily_lineage(history: DataFrame, limit: int | None = None) -> DataFrame:
    """What each batch changed and why, by ingestion day and purchase; ``limit``
    as in :func:`history_listing`."""
    return _limited(history.select(
        F.col("transaction_date").alias("ingestion_day"), "batch_id", "purchase_id",
        F.col("version_number").alias("v"), "version_type", "change_reason", "gmv_date",
        "gmv_amount", "subsidiary",
    ).orderBy("ingestion_day", "purchase_id", "v", "batch_id", "version_type"), limit)


# --------------------------------------------------------------------------- SQL access

VERSIONS_VIEW = "gmv_versions"
CURRENT_VIEW = "gmv_current"

# What a period earns by today's knowledge, with how often its purchases were revised.
PERIOD_SQL = f"""
WITH revisions AS (SELECT purchase_id, count(*) AS versions FROM {VERSIONS_VIEW} GROUP BY purchase_id)
SELECT c.gmv_date AS date, c.subsidiary, CAST(sum(c.gmv_amount) AS DECIMAL(28, 2)) AS gmv,
       count(*) AS purchases, sum(r.versions) AS versions, max(c.transaction_date) AS last_change
FROM {CURRENT_VIEW} c JOIN revisions r ON r.purchase_id = c.purchase_id
WHERE c.gmv_date BETWEEN :first_day AND :last_day
GROUP BY c.gmv_date, c.subsidiary
"""


def register_serving_views(spark: SparkSession, history: DataFrame, as_of: DateLike | None = None) -> None:
    """Make the stored versions and the current view known to SQL users by name.

    With ``as_of``, both show only what was known at the end of that day.
    """
    known = history if as_of is None else history.where(F.col("transaction_date") <= _d(as_of))
    known.createOrReplaceTempView(VERSIONS_VIEW)
    current_snapshot(known).createOrReplaceTempView(CURRENT_VIEW)


def serving_query(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL over the serving views with named parameters (``:name`` markers),
    bound as typed literals rather than spliced into the text."""
    return spark.sql(text, args=params)
