"""Data-quality checks and invariants on a stored GMV history.

Each ``dq_*`` function returns the offending rows, so a failure can be inspected
as data. :func:`quality_gate` runs all twelve in one pass of fused aggregates
(by version key, by purchase and by day) and returns one row per check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.functions.columns import count_if, sha256_of, utc_date
from chronofold.operators.versions import version_rank_columns
from chronofold.spec import (
    FINGERPRINT_COLUMNS,
    HISTORY_SCHEMA,
    UNKNOWN_SUBSIDIARY,
    VERSION_INITIAL,
    VERSION_RESTATEMENT,
)

DateLike = dt.date | str
BLOCKING = "BLOCKING"
WARNING = "WARNING"


def _d(x: DateLike) -> Column:
    return F.lit(x).cast("date")


@dataclass(frozen=True)
class GateThresholds:
    """Tunable limits of the warning checks."""

    unknown_sla_days: int = 7
    volume_window_days: int = 30
    volume_spike_factor: float = 5.0
    restatement_min_rows: int = 10
    restatement_rate: float = 0.5


class QualityGateFailed(RuntimeError):
    """Raised when a blocking check fails and a batch must not be published."""


# --------------------------------------------------------------------------- row predicates

def _causality_violation(history: DataFrame) -> Column:
    return F.col("transaction_date") < utc_date(history, "version_valid_from_ts")


def _amount_invalid() -> Column:
    return F.col("gmv_amount").isNull() | (F.col("gmv_amount") < F.lit(0))


def _ineligible_with_amount() -> Column:
    return ((F.col("is_gmv_eligible") == F.lit(False)) & F.col("gmv_amount").isNotNull()
            & (F.col("gmv_amount") != F.lit(0)))


def _eligible_unreleased() -> Column:
    return (F.col("is_gmv_eligible") == F.lit(True)) & F.col("release_date").isNull()


def _subsidiary_missing() -> Column:
    return F.col("subsidiary").isNull()


def _complete_without_value() -> Column:
    return (F.col("is_complete") == F.lit(True)) & F.col("purchase_gross_value").isNull()


def _future(day: DateLike) -> Column:
    return F.col("transaction_date") > _d(day)


# --------------------------------------------------------------------------- single checks

def dq_unique_grain(history: DataFrame) -> DataFrame:
    """(purchase, version) pairs stored more than once, with their row count."""
    return (history.groupBy("purchase_id", "version_number").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def dq_version_gaps(history: DataFrame) -> DataFrame:
    """Purchases whose highest version differs from their row count."""
    return (history.groupBy("purchase_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.max("version_number").alias("max_version"))
            .where(F.col("max_version") != F.col("versions")))


def dq_causality(history: DataFrame) -> DataFrame:
    """Versions known before the UTC date of the source event they reflect."""
    return (history.where(_causality_violation(history))
            .select("purchase_id", "version_number", "transaction_date", "version_valid_from_ts"))


def dq_amount_valid(history: DataFrame) -> DataFrame:
    """Versions with a missing or negative GMV amount."""
    return history.where(_amount_invalid()).select("purchase_id", "version_number", "gmv_amount")


def dq_ineligible_zero(history: DataFrame) -> DataFrame:
    """Ineligible versions that still carry an amount."""
    return (history.where(_ineligible_with_amount())
            .select("purchase_id", "version_number", "gmv_amount", "gmv_ineligibility_reason"))


def dq_eligible_released(history: DataFrame) -> DataFrame:
    """Eligible versions without a release date."""
    return history.where(_eligible_unreleased()).select("purchase_id", "version_number", "gmv_date")


def dq_subsidiary_present(history: DataFrame) -> DataFrame:
    """Versions with no subsidiary at all (``UNKNOWN`` passes)."""
    return history.where(_subsidiary_missing()).select("purchase_id", "version_number", "transaction_date")


def dq_no_future_partition(history: DataFrame, day: DateLike) -> DataFrame:
    """Versions dated after the batch being gated."""
    return history.where(_future(day)).select("purchase_id", "version_number", "transaction_date")


def dq_complete_has_value(history: DataFrame) -> DataFrame:
    """Complete versions without a gross value."""
    return history.where(_complete_without_value()).select("purchase_id", "version_number", "gmv_amount")


def _current_subsidiary_and_first_seen(history: DataFrame) -> DataFrame:
    """Per purchase: the current version's subsidiary and the first day seen, in one
    aggregation (``max_by`` over the version order instead of a window and a join)."""
    rank = F.struct(*[F.col(c) for c in version_rank_columns(("subsidiary",))])
    return history.groupBy("purchase_id").agg(
        F.max_by("subsidiary", rank).alias("subsidiary"),
        F.min("transaction_date").alias("first_seen"),
    )


def dq_unknown_sla(history: DataFrame, day: DateLike, sla_days: int = 7) -> DataFrame:
    """Purchases whose current subsidiary is still ``UNKNOWN`` and that were first
    seen more than ``sla_days`` before ``day``."""
    per = _current_subsidiary_and_first_seen(history)
    return (per.where((F.col("subsidiary") == F.lit(UNKNOWN_SUBSIDIARY))
                      & (F.col("first_seen") < F.date_sub(_d(day), sla_days)))
            .select("purchase_id", "first_seen"))


def version_stats(history: DataFrame) -> DataFrame:
    """Per purchase: row count, highest version and first day seen."""
    return history.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version_number").alias("max_version"),
        F.min("transaction_date").alias("first_seen"),
    )


def version_volume(history: DataFrame, day: DateLike, window_days: int = 30) -> DataFrame:
    """Versions per ingestion day in ``[day - window_days, day]``, with the mean
    over the days that have rows (empty days are skipped, not zero)."""
    lo, hi = F.date_sub(_d(day), window_days), _d(day)
    per_day = (history.where(F.col("transaction_date").between(lo, hi))
               .groupBy(F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("versions")))
    # One row per day in the window: a bounded, tiny frame, so an unpartitioned window is fine.
    return (per_day.withColumn("window_mean", F.avg("versions").over(Window.partitionBy()))
            .orderBy("day"))


def _day_summary(history: DataFrame, day: DateLike, window_days: int) -> DataFrame:
    """One row for the batch day: its versions and restatements, and the mean
    daily volume over the days in ``[day - window_days, day]`` that have rows."""
    lo, hi = F.date_sub(_d(day), window_days), _d(day)
    per_day = (history.where(F.col("transaction_date").between(lo, hi))
               .groupBy("transaction_date")
               .agg(F.count(F.lit(1)).alias("n"),
                    count_if(F.col("version_type") == F.lit(VERSION_RESTATEMENT)).alias("r")))
    today = F.col("transaction_date") == hi
    return per_day.agg(
        F.coalesce(F.sum(F.when(today, F.col("n"))), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.sum(F.when(today, F.col("r"))), F.lit(0)).cast("bigint").alias("restatements"),
        F.avg("n").alias("window_mean"),
    ).withColumn("day", hi)


def _spike_fired(factor: float) -> Column:
    return F.coalesce((F.col("window_mean") > 0) & (F.col("versions") > F.lit(factor) * F.col("window_mean")),
                      F.lit(False))


def _restatement_fired(min_rows: int, rate: float) -> Column:
    return (F.col("versions") >= min_rows) & (F.col("restatements") >= F.lit(rate) * F.col("versions"))


def dq_volume_spike(history: DataFrame, day: DateLike, window_days: int = 30,
                    factor: float = 5.0) -> DataFrame:
    """One row: the batch day's versions against the trailing mean; fires above
    ``factor`` times the mean (exactly ``factor`` times does not fire)."""
    return _day_summary(history, day, window_days).select(
        "day", "versions", "window_mean", _spike_fired(factor).alias("fired"))


def dq_restatement_rate(history: DataFrame, day: DateLike, min_rows: int = 10,
                        rate: float = 0.5) -> DataFrame:
    """One row: the batch day's versions and restatements; fires when at least
    ``min_rows`` versions and a share of restatements of ``rate`` or more."""
    return _day_summary(history, day, 0).select(
        "day", "versions", "restatements", _restatement_fired(min_rows, rate).alias("fired"))


# --------------------------------------------------------------------------- the gate

BLOCKING_CHECKS = ("dq_unique_grain", "dq_version_gaps", "dq_causality", "dq_amount_valid",
                   "dq_ineligible_zero", "dq_eligible_released", "dq_subsidiary_present",
                   "dq_no_future_partition")
WARNING_CHECKS = ("dq_complete_has_value", "dq_unknown_sla", "dq_volume_spike", "dq_restatement_rate")


def quality_gate(history: DataFrame, day: DateLike, limits: GateThresholds = GateThresholds()) -> DataFrame:
    """All twelve checks plus the verdict, as ``(check, severity, violations, ok)``.

    The history is read twice: once aggregated by ``(purchase, version)`` and then
    by purchase (grain, gaps, row rules, subsidiary SLA) and once by day (volume
    and restatement rate). Warnings are reported but never fail the gate.
    """
    rank = F.struct(*[F.col(c) for c in version_rank_columns(("subsidiary",))])
    row_rules = {
        "dq_causality": _causality_violation(history),
        "dq_amount_valid": _amount_invalid(),
        "dq_ineligible_zero": _ineligible_with_amount(),
        "dq_eligible_released": _eligible_unreleased(),
        "dq_subsidiary_present": _subsidiary_missing(),
        "dq_no_future_partition": _future(day),
        "dq_complete_has_value": _complete_without_value(),
    }
    by_version = history.groupBy("purchase_id", "version_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("subsidiary", rank).alias("sub"),
        F.max(rank).alias("rank"),
        F.min("transaction_date").alias("first_seen"),
        *[count_if(cond).alias(name) for name, cond in row_rules.items()],
    )
    by_purchase = by_version.groupBy("purchase_id").agg(
        F.sum("n").alias("n"),
        F.max("version_number").alias("max_version"),
        F.max_by("sub", "rank").alias("sub"),
        F.min("first_seen").alias("first_seen"),
        count_if(F.col("n") > 1).alias("dq_unique_grain"),
        *[F.sum(name).alias(name) for name in row_rules],
    )
    sla_cut = F.date_sub(_d(day), limits.unknown_sla_days)
    totals = by_purchase.agg(
        F.coalesce(F.sum("dq_unique_grain"), F.lit(0)).cast("bigint").alias("dq_unique_grain"),
        count_if(F.col("max_version") != F.col("n")).alias("dq_version_gaps"),
        count_if((F.col("sub") == F.lit(UNKNOWN_SUBSIDIARY)) & (F.col("first_seen") < sla_cut)).alias("dq_unknown_sla"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in row_rules],
    )
    days = _day_summary(history, day, limits.volume_window_days).select(
        _spike_fired(limits.volume_spike_factor).cast("bigint").alias("dq_volume_spike"),
        _restatement_fired(limits.restatement_min_rows, limits.restatement_rate).cast("bigint")
        .alias("dq_restatement_rate"))

    order = {name: i for i, name in enumerate((*BLOCKING_CHECKS, *WARNING_CHECKS, "gate"))}
    severity = {**{n: BLOCKING for n in BLOCKING_CHECKS}, **{n: WARNING for n in WARNING_CHECKS}}

    def stack(frame: DataFrame, names: list[str]) -> DataFrame:
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check"), F.lit(severity[n]).alias("severity"),
                     F.col(n).cast("bigint").alias("violations"), F.lit(order[n]).alias("_ord"))
            for n in names])).alias("c")).select("c.*")

    # Every blocking check lives in ``totals``, so the verdict is computed there too
    # and the history is not aggregated a second time for it.
    failed = sum(F.when(F.col(n) > 0, F.lit(1)).otherwise(F.lit(0)) for n in BLOCKING_CHECKS)
    totals = totals.withColumn("gate", failed.cast("bigint"))
    severity["gate"] = BLOCKING
    stacked = stack(totals, [n for n in order if n in totals.columns]).unionByName(
        stack(days, ["dq_volume_spike", "dq_restatement_rate"]))
    return stacked.withColumn("ok", F.col("violations") == F.lit(0)).orderBy("_ord").drop("_ord")


def assert_gate_passes(gate: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` unless the gate row is ok."""
    row = gate.where(F.col("check") == F.lit("gate")).select("ok", "violations").first()
    if row is None or not row["ok"]:
        failed = gate.where((F.col("severity") == F.lit(BLOCKING)) & ~F.col("ok") & (F.col("check") != "gate"))
        names = [r["check"] for r in failed.select("check").collect()]
        raise QualityGateFailed(f"blocking checks failed: {', '.join(names)}")


# --------------------------------------------------------------------------- invariants

def table_fingerprint(history: DataFrame) -> DataFrame:
    """Order-free content fingerprint: row count and the decimal sum of the first
    15 hex digits of each row's SHA-256 over 18 business columns. Wall-clock
    columns and change reasons do not affect it."""
    h = sha256_of(list(FINGERPRINT_COLUMNS))
    part = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    return history.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(part), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("fingerprint"),
    )


def check_consecutive_differ(history: DataFrame) -> DataFrame:
    """Versions whose payload hash equals one of the preceding version's.

    The preceding version is the highest lower number present for the purchase.
    """
    # Dealt by purchase once, which serves the grouping and the window.
    numbered = history.where("purchase_id is not null and version_number is not null").repartition("purchase_id")
    versions = numbered.groupBy("purchase_id", "version_number").agg(F.collect_set("payload_hash").alias("hashes"))
    order = Window.partitionBy("purchase_id").orderBy("version_number")
    compared = versions.select("purchase_id", "version_number", F.lag("version_number").over(order).alias("previous_version"),
                               F.arrays_overlap("hashes", F.lag("hashes").over(order)).alias("same"))
    return compared.where("same and previous_version is not null").drop("same")


def check_snapshot_prefix(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Whether a saved earlier copy is a strict subset of the live table: every
    earlier row (with multiplicity, all columns null-safe) is still there and the
    live table has more rows."""
    cols = earlier.columns
    tagged = (earlier.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_l"))
              .unionByName(later.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_l"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_e").alias("e"), F.sum("_l").alias("l"))
    out = per_row.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("earlier_rows"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("later_rows"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
    )
    return out.withColumn("ok", (F.col("missing_rows") == 0) & (F.col("later_rows") > F.col("earlier_rows")))


def schema_violations(schema: T.StructType, contract: T.StructType = HISTORY_SCHEMA) -> int:
    """Contract columns missing, out of place or of another type, plus extra columns.

    Nullability (of columns and of array elements) is not part of the contract:
    Parquet reads every column back as nullable.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    expected = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    bad = sum(1 for i, (name, dtype) in enumerate(expected)
              if i >= len(actual) or actual[i][0] != name or actual[i][1] != dtype)
    names = {n for n, _ in expected}
    return bad + sum(1 for n, _ in actual if n not in names)


def check_contract(history: DataFrame, contract: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """One row per rule: the schema, ``gmv_date`` equal to ``release_date``, and
    version 1 typed ``INITIAL``."""
    schema_bad = schema_violations(history.schema, contract)
    cols = set(history.columns)
    if {"gmv_date", "release_date"} <= cols:
        date_rule = count_if(~F.col("gmv_date").eqNullSafe(F.col("release_date")))
    else:
        date_rule = F.lit(None).cast("bigint")
    if {"version_number", "version_type"} <= cols:
        first_rule = count_if((F.col("version_number") == 1)
                              & ~F.col("version_type").eqNullSafe(F.lit(VERSION_INITIAL)))
    else:
        first_rule = F.lit(None).cast("bigint")
    counts = history.agg(date_rule.alias("d"), first_rule.alias("f"))
    rules = counts.select(F.explode(F.array(
        F.struct(F.lit("schema").alias("rule"), F.lit(schema_bad).cast("bigint").alias("violations")),
        F.struct(F.lit("gmv_date_is_release_date").alias("rule"), F.col("d").alias("violations")),
        F.struct(F.lit("first_version_initial").alias("rule"), F.col("f").alias("violations")),
    )).alias("r")).select("r.*")
    return rules.withColumn("ok", F.coalesce(F.col("violations") == 0, F.lit(False)))
