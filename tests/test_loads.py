"""Loading jobs: idempotent day loads, state refresh modes, replays, gating, landing."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from pathlib import Path

import pytest
from chronofold.operators.state import state_as_of
from chronofold.plans import load
from chronofold.sources import tables
from chronofold.spec import HISTORY_COLUMNS, PURCHASE_FEED, WALL_CLOCK_COLUMNS
from scenario import EXTRAS, ITEMS, PURCHASES, frames, purchase

DAYS = sorted({r[-1] for r in PURCHASES} | {r[-1] for r in ITEMS} | {r[-1] for r in EXTRAS})
COMPARED = [c for c in HISTORY_COLUMNS if c not in WALL_CLOCK_COLUMNS]


def _feeds(spark, **kw):
    return load.Feeds(*frames(spark, **kw))


def _rows(df):
    return sorted(tuple(r) for r in df.select(COMPARED).collect())


def _files(folder: Path) -> dict[str, str]:
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = Path(root) / n
                out[str(p.relative_to(folder))] = hashlib.sha256(p.read_bytes()).hexdigest()
    return out


def test_rerunning_a_day_changes_nothing_else(spark, scratch):
    feeds = _feeds(spark)
    wh = load.Warehouse(str(scratch))
    for d in DAYS:
        load.daily_load(spark, feeds, wh, d)
    before = _files(Path(wh.history))
    first = _rows(tables.read_history(spark, wh.history))
    rows, n = load.daily_load(spark, feeds, wh, dt.date(2023, 5, 2))
    assert n == 1 and rows.count() == 1
    after = _files(Path(wh.history))
    untouched = {k for k in before if "transaction_date=2023-05-02" not in k}
    assert {k: before[k] for k in untouched} == {k: after[k] for k in untouched}
    assert _rows(tables.read_history(spark, wh.history)) == first


def test_refresh_rebuilds_for_past_days_and_folds_forward(spark, scratch):
    feeds = _feeds(spark)
    wh = load.Warehouse(str(scratch))
    modes = []
    for d in ["2023-04-06", "2023-05-01", "2023-04-05", "2023-05-15"]:
        snaps, mode = load.refresh_feed_states(spark, feeds, wh, d)
        tables.publish_snapshots(spark, wh.states, snaps)
        modes.append(mode["purchase"])
        expected = state_as_of(feeds.purchases, PURCHASE_FEED, d).drop("state_date")
        state = tables.read_snapshot(spark, next(s for s in snaps if s.feed == "purchase"), PURCHASE_FEED)
        assert sorted(map(tuple, state.collect())) == sorted(map(tuple, expected.collect()))
    assert modes == ["rebuild", "fold", "rebuild", "fold"]


def test_a_feed_with_no_rows_yet_has_an_empty_state(spark, scratch):
    feeds = _feeds(spark)
    summary = load.refresh_feed_state(spark, feeds, load.Warehouse(str(scratch)), "2023-04-03")
    keys = {r.feed: r.keys for r in summary.collect()}
    assert keys == {"purchase": 1, "product_item": 0, "purchase_extra_info": 1}


def test_replay_retires_state_snapshots_from_its_start(spark, scratch):
    feeds = _feeds(spark)
    wh = load.Warehouse(str(scratch))
    for d in ["2023-04-10", "2023-05-02"]:
        snaps, _ = load.refresh_feed_states(spark, feeds, wh, d)
        tables.publish_snapshots(spark, wh.states, snaps)
    load.replay_from_day(spark, feeds, wh, "2023-04-25")
    assert tables.newest_snapshot(spark, wh.states, "purchase").state_date == dt.date(2023, 4, 10)


def test_a_past_version_state_continues_from_the_snapshot_before_it(spark, scratch):
    feeds, wh = _feeds(spark), load.Warehouse(str(scratch))
    load.backfill_history(spark, feeds, wh)
    for day in ("2023-04-10", "2023-06-01"):
        load.refresh_version_state(spark, wh, day)
    assert tables.newest_snapshot(spark, wh.states, "latest_version", before="2023-05-02").state_date == dt.date(2023, 4, 10)
    assert {r.purchase_id: r.version_number for r in load.refresh_version_state(spark, wh, "2023-05-02").collect()} == {101: 4, 202: 2, 303: 1}


def test_landing_keeps_every_row_and_replaces_only_rewritten_days(spark, scratch):
    feeds = _feeds(spark)
    counts = load.land_change_feeds(spark, feeds, str(scratch))
    per_feed = {}
    for r in counts.collect():
        per_feed[r.feed] = per_feed.get(r.feed, 0) + r.rows
    assert per_feed == {"purchase": 6, "product_item": 4, "purchase_extra_info": 4}
    path = str(scratch / "purchase")
    before = _files(Path(path))
    one_day = feeds.purchases.where("transaction_date = '2023-05-02'")
    tables.land_change_feed(one_day, PURCHASE_FEED, path)
    after = _files(Path(path))
    assert {k: v for k, v in before.items() if "2023-05-02" not in k} == \
           {k: v for k, v in after.items() if "2023-05-02" not in k}
    landed = tables.read_landed_feed(spark, PURCHASE_FEED, path)
    assert landed.count() == 6 and landed.schema == PURCHASE_FEED.schema


def test_replaced_snapshots_go_and_any_day_can_still_be_refreshed(spark, scratch):
    feeds, wh = _feeds(spark), load.Warehouse(str(scratch))
    rows = load.retire_state_snapshots(spark, feeds, wh, ["2023-04-10", "2023-05-02"]).collect()
    assert {(str(r.state_date), r.kept) for r in rows} == {("2023-04-10", False), ("2023-05-02", True)}
    assert tables.remove_replaced_snapshots(spark, wh.states, "purchase") == []
    load.replay_from_day(spark, feeds, wh, "2023-04-25")
    assert tables.newest_snapshot(spark, wh.states, "purchase") is None
    keys = {r.feed: r["keys"] for r in load.refresh_feed_state(spark, feeds, wh, "2023-04-10").collect()}
    assert keys["purchase"] == 2


def test_a_load_from_the_version_snapshot_equals_one_from_the_history(spark, scratch):
    feeds, wh = _feeds(spark), load.Warehouse(str(scratch), fmt="orc")
    stored, _ = load.backfill_history(spark, feeds, wh)
    expected = _rows(stored)
    for day in ("2023-04-20", "2023-05-01"):
        state = load.refresh_version_state(spark, wh, day)
        assert {r.purchase_id: r.version_number for r in state.collect()}[101] == 4
    load.daily_load(spark, feeds, wh, "2023-05-02")
    assert _rows(tables.read_history(spark, wh.history, fmt="orc")) == expected
    load.daily_load(spark, feeds, wh, "2023-04-20")
    assert tables.newest_snapshot(spark, wh.states, "latest_version") is None
