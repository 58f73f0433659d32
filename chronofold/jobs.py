"""Runnable jobs: each reads the tables in a folder and runs one operator.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet table
per input (``purchase_events``, ``item_events``, ``extra_info_events``,
``cost_events``, ``gmv_history``), and returns a DataFrame. Parameters default to
the values a daily run in the middle of the first quarter of 2023 would use; the
operators underneath take them as arguments.

Jobs that write (loads, replays, landings, checks that save copies) write into a
fresh folder under the session's checkpoint directory, never into the input
folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofold.operators import closing, facts, quality, serving, state, versions
from chronofold.plans import checks as plan_checks
from chronofold.plans import load
from chronofold.sources.tables import (
    fresh_folder,
    scan_table,
    write_history_days,
    write_state_snapshot,
)
from chronofold.spec import (
    COST_FEED,
    EXTRA_INFO_FEED,
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    ITEM_FEED,
    ITEM_FEED_BY_ITEM,
    PURCHASE_FEED,
)

log = logging.getLogger(__name__)

BATCH_DAY = dt.date(2023, 1, 20)
NEXT_MONTH_DAY = dt.date(2023, 2, 1)
MONTH_END = dt.date(2023, 1, 31)
QUARTER_END = dt.date(2023, 3, 31)
SAVED_STATE_DAY = dt.date(2023, 1, 15)
AUDIT_CUTOFF = dt.date(2023, 1, 15)
FEED_AUDIT_CUTOFF = dt.date(2023, 1, 31)
SNAPSHOT_DAYS = (dt.date(2023, 1, 10), dt.date(2023, 1, 15), dt.date(2023, 1, 20))
PERIOD_CUTOFFS = (dt.date(2023, 1, 10), dt.date(2023, 1, 20), dt.date(2023, 1, 31))
WAITING_DAY = dt.date(2023, 2, 15)
PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 1, 15))


# --------------------------------------------------------------------------- inputs

def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, f"{folder.rstrip('/')}/{name}.parquet")


def _feeds(spark: SparkSession, folder: str) -> load.Feeds:
    return load.Feeds.from_folder(spark, folder)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "gmv_history").select(*HISTORY_COLUMNS)


def _scratch(spark: SparkSession, label: str) -> str:
    return fresh_folder(spark, label)


# --------------------------------------------------------------------------- feed state

def purchase_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase state: the newest event per purchase, whole row."""
    return state.latest_state(_table(spark, folder, "purchase_events"), PURCHASE_FEED)


def item_state_by_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Item state keyed by purchase; rows without a purchase are ignored."""
    return state.latest_state(_table(spark, folder, "item_events"), ITEM_FEED)


def item_state_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Item state keyed by item, for the item-key join mode."""
    return state.latest_state(_table(spark, folder, "item_events"), ITEM_FEED_BY_ITEM)


def extra_info_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Subsidiary state: the newest extra-info event per purchase."""
    return state.latest_state(_table(spark, folder, "extra_info_events"), EXTRA_INFO_FEED)


def cost_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction-cost state under the same last-writer-wins rule."""
    return state.latest_state(_table(spark, folder, "cost_events"), COST_FEED)


def purchase_state_as_of(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Purchase state at the end of a day; later rows cannot leak in."""
    return state.state_as_of(_table(spark, folder, "purchase_events"), PURCHASE_FEED, day)


def fold_state_incremental(spark: SparkSession, folder: str, saved_day: dt.date = SAVED_STATE_DAY,
                           day: dt.date = BATCH_DAY) -> DataFrame:
    """Save the purchase state at ``saved_day``, then fold later rows into it."""
    feed = _table(spark, folder, "purchase_events")
    snap = write_state_snapshot(state.state_as_of(feed, PURCHASE_FEED, saved_day), PURCHASE_FEED,
                                _scratch(spark, "saved-state"), saved_day)
    saved = scan_table(spark, snap.path, PURCHASE_FEED.schema)
    return state.fold_state(saved, feed, PURCHASE_FEED, saved_day, day)


def ingestion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which any of the three GMV feeds landed rows."""
    return state.ingestion_days(_feeds(spark, folder).by_spec())


def affected_keys(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Purchases touched on a day by any feed, header or not."""
    f = _feeds(spark, folder)
    return state.affected_keys(f.purchases, f.items, f.extras, day)


def resolve_item_keys(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Items changed on a day mapped to every purchase pointing at them."""
    f = _feeds(spark, folder)
    headers = state.state_as_of(f.purchases, PURCHASE_FEED, day)
    return state.resolve_item_keys(headers, f.items, day)


# --------------------------------------------------------------------------- facts and versions

def _states_as_of(f: load.Feeds, day: dt.date) -> list[DataFrame]:
    return [state.state_as_of(df, spec, day) for df, spec in f.by_spec()]


def purchase_facts_as_of(spark: SparkSession, folder: str, day: dt.date = QUARTER_END) -> DataFrame:
    """Every purchase's GMV fact from the three states at the end of a day."""
    return facts.assemble_facts(*_states_as_of(_feeds(spark, folder), day))


def payload_hashes_as_of(spark: SparkSession, folder: str, day: dt.date = QUARTER_END) -> DataFrame:
    """SHA-256 of the twelve payload fields of every fact at the end of a day."""
    return facts.with_payload_hash(purchase_facts_as_of(spark, folder, day)).select("purchase_id", "payload_hash")


def assemble_candidates(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """One day's candidate facts: touched purchases that have a header."""
    f = _feeds(spark, folder)
    touched = state.affected_keys(f.purchases, f.items, f.extras, day)
    return facts.assemble_candidates(*_states_as_of(f.of_purchases(touched), day), touched)


def fact_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase's fact at the end of each day one of its feeds changed."""
    f = _feeds(spark, folder)
    return versions.fact_timeline(f.purchases, f.items, f.extras)


def previous_versions(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Each purchase's last stored version before a day: a load's anchors."""
    return versions.previous_versions(_history(spark, folder), day)


def new_versions(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """The rows a load of one day appends to the stored history."""
    return plan_checks.versions_for_day(_feeds(spark, folder), _history(spark, folder), day)


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history from the feeds in one plan, written by ingestion day."""
    wh = load.Warehouse(_scratch(spark, "backfill"))
    rows, _ = load.backfill_history(spark, _feeds(spark, folder), wh)
    return rows


def backfill_history_item_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history with items joined by item key, written by day."""
    wh = load.Warehouse(_scratch(spark, "backfill-item-mode"), item_key="prod_item_id")
    rows, _ = load.backfill_history(spark, _feeds(spark, folder), wh)
    return rows


# --------------------------------------------------------------------------- loads and replays

def land_change_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three feeds with declared schemas, partitioned by day; rows per day."""
    return load.land_change_feeds(spark, _feeds(spark, folder), _scratch(spark, "landed"))


def refresh_feed_state(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Refresh and publish the three feed states at a day; keys per state."""
    wh = load.Warehouse(_scratch(spark, "states"))
    return load.refresh_feed_state(spark, _feeds(spark, folder), wh, day)


def daily_load(spark: SparkSession, folder: str, day: dt.date = NEXT_MONTH_DAY) -> DataFrame:
    """Load one day diffing against the stored ``gmv_history``; the day is written
    to a fresh warehouse so the input table stays as delivered."""
    wh = load.Warehouse(_scratch(spark, "daily-load"))
    rows, written = load.daily_load(spark, _feeds(spark, folder), wh, day, history=_history(spark, folder))
    log.info("%s rows written for %s", written, day)
    return rows


def daily_load_item_mode(spark: SparkSession, folder: str, day: dt.date = NEXT_MONTH_DAY) -> DataFrame:
    """Load one day as :func:`daily_load` does, with items joined by item key."""
    wh = load.Warehouse(_scratch(spark, "daily-load-item-mode"), item_key="prod_item_id")
    rows, written = load.daily_load(spark, _feeds(spark, folder), wh, day, history=_history(spark, folder))
    log.info("%s rows written for %s", written, day)
    return rows


def gated_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load all ingestion days in order behind the gate, up to the first that fails."""
    outcome = load.gated_catch_up(spark, _feeds(spark, folder), load.Warehouse(_scratch(spark, "catch-up")))
    for r in outcome.where("status = 'rejected'").collect():
        log.error("%s was rejected: %s", r.day, ", ".join(r.failed_checks))
    return outcome


def retire_state_snapshots(spark: SparkSession, folder: str, days: tuple[dt.date, ...] = SNAPSHOT_DAYS) -> DataFrame:
    """Refresh the feed states day by day and delete the snapshots replaced on the way."""
    return load.retire_state_snapshots(spark, _feeds(spark, folder), load.Warehouse(_scratch(spark, "retired")), days)


def version_state_as_of(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY,
                        saved_day: dt.date = SAVED_STATE_DAY) -> DataFrame:
    """Each purchase's latest stored version at a day, carried forward from an earlier snapshot."""
    wh, history = load.Warehouse(_scratch(spark, "version-state")), _history(spark, folder)
    load.refresh_version_state(spark, wh, saved_day, history)
    return load.refresh_version_state(spark, wh, day, history)


def convert_table_format(spark: SparkSession, folder: str, fmt: str = "orc") -> DataFrame:
    """Write the stored history in another format, partitioned by day, and read it back."""
    history, path = _history(spark, folder), _scratch(spark, f"history-{fmt}")
    write_history_days(spark, history, path, fmt=fmt)
    return scan_table(spark, path, history.schema, fmt).select(*HISTORY_COLUMNS)


def gated_daily_load(spark: SparkSession, folder: str, day: dt.date = NEXT_MONTH_DAY) -> DataFrame:
    wh = load.Warehouse(_scratch(spark, "gated-load"))
    gate, _ = load.gated_daily_load(spark, _feeds(spark, folder), wh, day, history=_history(spark, folder))
    return gate


def replay_from_day(spark: SparkSession, folder: str, start: dt.date = BATCH_DAY) -> DataFrame:
    """Replay from ``start`` on a working copy of ``gmv_history``."""
    wh = load.Warehouse(_scratch(spark, "replay"))
    stored = _history(spark, folder)
    write_history_days(spark, stored.where(F.col("transaction_date") >= F.lit(start)), wh.history)
    rows, _ = load.replay_from_day(spark, _feeds(spark, folder), wh, start, history=stored)
    return rows


# --------------------------------------------------------------------------- history from feeds

def _feed_history(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return versions.backfill_versions(f.purchases, f.items, f.extras)


def gmv_daily_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily GMV by subsidiary, end to end from the feeds."""
    return serving.gmv_daily_by_subsidiary(_feed_history(spark, folder))


def gmv_daily_as_of_from_feeds(spark: SparkSession, folder: str, as_of: dt.date = BATCH_DAY) -> DataFrame:
    """Daily GMV by subsidiary as known at a day, from the feeds. Later rows never change the
    answer, so the feeds are cut at the day when they are read."""
    f = _feeds(spark, folder).through(as_of)
    return serving.gmv_daily_as_of(versions.backfill_versions(f.purchases, f.items, f.extras), as_of)


def gmv_total_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Total current GMV from the feeds (0.00 when there is none)."""
    return serving.gmv_total(_feed_history(spark, folder), empty_as_zero=True)


def restatement_audit_from_feeds(spark: SparkSession, folder: str,
                                 before: dt.date = FEED_AUDIT_CUTOFF) -> DataFrame:
    """What changed between a cutoff and now, on history built from the feeds."""
    return serving.restatement_audit(_feed_history(spark, folder), before)


# --------------------------------------------------------------------------- serving the stored history

def gmv_close_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each release month's GMV at its close and now, with the changes in between by kind."""
    return closing.gmv_close_reconciliation(_feed_history(spark, folder))


def gmv_settling_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of final GMV that is known after each number of days."""
    days = load.ingestion_days(_feeds(spark, folder).by_spec()).agg(F.min("day"), F.max("day")).first()
    if days[0] is None:
        return closing.gmv_settling_curve(_feed_history(spark, folder), QUARTER_END, QUARTER_END).limit(0)
    return closing.gmv_settling_curve(_feed_history(spark, folder), *days)


def gmv_metric_rollup(spark: SparkSession, folder: str, day: dt.date = QUARTER_END) -> DataFrame:
    """GMV, purchases and buyers by month, subsidiary and producer, with subtotals, as known on ``day``."""
    return closing.gmv_metric_rollup(purchase_facts_as_of(spark, folder, day))


def cost_adjusted_gmv(spark: SparkSession, folder: str, day: dt.date = QUARTER_END) -> DataFrame:
    """Daily GMV by subsidiary net of VAT and instalment costs, as known on ``day``."""
    costs = state.state_as_of(_table(spark, folder, "cost_events"), COST_FEED, day)
    return closing.cost_adjusted_gmv(purchase_facts_as_of(spark, folder, day), costs)


def parts_without_header(spark: SparkSession, folder: str, day: dt.date = WAITING_DAY) -> DataFrame:
    """Purchases of which parts have landed by ``day`` but no header."""
    f = _feeds(spark, folder)
    return closing.parts_without_header(f.purchases, f.items, f.extras, _table(spark, folder, "cost_events"), day)


def serving_views(spark: SparkSession, folder: str, first_day: dt.date = PERIOD[0], last_day: dt.date = PERIOD[1]) -> DataFrame:
    """Register the SQL views and ask them for a period's GMV and revisions."""
    serving.register_serving_views(spark, _history(spark, folder))
    return serving.serving_query(spark, serving.PERIOD_SQL, first_day=first_day, last_day=last_day)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current view: each purchase's top stored version."""
    return serving.current_snapshot(_history(spark, folder))


def snapshot_as_of(spark: SparkSession, folder: str, as_of: dt.date = BATCH_DAY) -> DataFrame:
    """Each purchase's top version among rows known by a day."""
    return serving.snapshot_as_of(_history(spark, folder), as_of)


def gmv_daily_by_subsidiary(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily GMV by subsidiary from the stored history."""
    return serving.gmv_daily_by_subsidiary(_history(spark, folder))


def gmv_daily_as_of(spark: SparkSession, folder: str, as_of: dt.date = BATCH_DAY) -> DataFrame:
    """Daily GMV by subsidiary as known at the end of a day."""
    return serving.gmv_daily_as_of(_history(spark, folder), as_of)


def gmv_monthly_as_of(spark: SparkSession, folder: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Monthly GMV by subsidiary as known at a cutoff: the month-end close view."""
    return serving.gmv_monthly_as_of(_history(spark, folder), as_of)


def gmv_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total current GMV in the stored history."""
    return serving.gmv_total(_history(spark, folder))


def gmv_period_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """One business period's daily GMV as seen from several knowledge dates."""
    return serving.gmv_period_as_of(_history(spark, folder), PERIOD_CUTOFFS, *PERIOD)


def history_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version with its type, amount, flags and reasons."""
    return serving.history_listing(_history(spark, folder))


def current_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase with its current GMV and why it earns none."""
    return serving.current_listing(_history(spark, folder))


def daily_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch changed and why."""
    return serving.daily_lineage(_history(spark, folder))


def restatement_audit(spark: SparkSession, folder: str, before: dt.date = AUDIT_CUTOFF) -> DataFrame:
    """Purchases whose GMV, date or subsidiary changed between a cutoff and now."""
    return serving.restatement_audit(_history(spark, folder), before)


# --------------------------------------------------------------------------- quality

def version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase: stored rows, highest version, first day seen."""
    return quality.version_stats(_history(spark, folder))


def version_volume(spark: SparkSession, folder: str, day: dt.date = MONTH_END) -> DataFrame:
    """Versions per day over a trailing window, with its mean."""
    return quality.version_volume(_history(spark, folder), day)


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-free content fingerprint of the history, wall clock excluded."""
    return quality.table_fingerprint(_history(spark, folder))


def check_consecutive_differ(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose payload hash repeats the preceding version's."""
    return quality.check_consecutive_differ(_history(spark, folder))


def check_snapshot_prefix(spark: SparkSession, folder: str, cutoff: dt.date = BATCH_DAY) -> DataFrame:
    """Save the history as of ``cutoff`` apart, then compare it with the live table."""
    live = _history(spark, folder)
    saved = _scratch(spark, "earlier-copy")
    live.where(F.col("transaction_date") <= F.lit(cutoff)).write.parquet(saved)
    return quality.check_snapshot_prefix(scan_table(spark, saved, HISTORY_SCHEMA), live)


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history against its column contract and two structural rules."""
    return quality.check_contract(_table(spark, folder, "gmv_history"))


def quality_gate(spark: SparkSession, folder: str, day: dt.date = MONTH_END) -> DataFrame:
    """All twelve checks in one pass and the publish verdict."""
    return quality.quality_gate(_history(spark, folder), day)


def dq_unique_grain(spark: SparkSession, folder: str) -> DataFrame:
    """(purchase, version) pairs stored more than once."""
    return quality.dq_unique_grain(_history(spark, folder))


def dq_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose versions are not exactly 1..n."""
    return quality.dq_version_gaps(_history(spark, folder))


def dq_causality(spark: SparkSession, folder: str) -> DataFrame:
    """Versions known before the event they reflect."""
    return quality.dq_causality(_history(spark, folder))


def dq_amount_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with a missing or negative amount."""
    return quality.dq_amount_valid(_history(spark, folder))


def dq_ineligible_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Ineligible versions that still carry an amount."""
    return quality.dq_ineligible_zero(_history(spark, folder))


def dq_eligible_released(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible versions without a release date."""
    return quality.dq_eligible_released(_history(spark, folder))


def dq_subsidiary_present(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with no subsidiary at all."""
    return quality.dq_subsidiary_present(_history(spark, folder))


def dq_no_future_partition(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Versions dated after the batch being gated."""
    return quality.dq_no_future_partition(_history(spark, folder), day)


def dq_complete_has_value(spark: SparkSession, folder: str) -> DataFrame:
    """Complete versions without a gross value."""
    return quality.dq_complete_has_value(_history(spark, folder))


def dq_unknown_sla(spark: SparkSession, folder: str, day: dt.date = MONTH_END) -> DataFrame:
    """Purchases still without a subsidiary past the allowed days."""
    return quality.dq_unknown_sla(_history(spark, folder), day)


def dq_volume_spike(spark: SparkSession, folder: str, day: dt.date = MONTH_END) -> DataFrame:
    """Whether the batch day's volume exceeds the trailing mean by the factor."""
    return quality.dq_volume_spike(_history(spark, folder), day)


def dq_restatement_rate(spark: SparkSession, folder: str, day: dt.date = MONTH_END) -> DataFrame:
    """Whether half or more of the batch day's versions are restatements."""
    return quality.dq_restatement_rate(_history(spark, folder), day)


# --------------------------------------------------------------------------- reprocessing invariants

def check_no_future_leak(spark: SparkSession, folder: str, day: dt.date = BATCH_DAY) -> DataFrame:
    """Loading a past day gives the same rows with or without later data."""
    return plan_checks.check_no_future_leak(spark, _feeds(spark, folder), _history(spark, folder), day,
                                            _scratch(spark, "future-leak"))


def check_daily_equals_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day loads from empty give exactly the one-plan backfill."""
    return plan_checks.check_daily_equals_backfill(spark, _feeds(spark, folder), _scratch(spark, "daily-vs-backfill"))


def check_replay_idempotent(spark: SparkSession, folder: str, start: dt.date = BATCH_DAY) -> DataFrame:
    """Replaying from a closed day reproduces every history row."""
    return plan_checks.check_replay_idempotent(spark, _feeds(spark, folder), start, _scratch(spark, "replay-check"))


def check_rebuild_deterministic(spark: SparkSession, folder: str) -> DataFrame:
    """Two independent rebuilds from the feeds agree exactly."""
    return plan_checks.check_rebuild_deterministic(spark, _feeds(spark, folder), _scratch(spark, "rebuild-check"))
