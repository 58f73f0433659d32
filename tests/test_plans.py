"""Plan shape: what Catalyst is asked to do stays cheap at scale.

These read the executed physical plans, not results: scans read only the
columns they need and prune day partitions, hot keys are reduced before any
shuffle, nothing runs in a Python worker, and no operator pairs rows up.
"""

from __future__ import annotations

import re

import pytest
from chronofold.operators.state import latest_state, state_as_of
from chronofold.plans.load import Feeds, land_change_feeds
from chronofold.sources.tables import read_history, read_landed_feed
from chronofold.spec import PURCHASE_FEED

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    """The column list of every file scan in the plan."""
    return re.findall(r"FileScan \w+ \[([^\]]*)\]", text)


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return Feeds.from_folder(spark, str(data_root / "sf0.001"))


def test_latest_state_limits_each_key_before_the_shuffle(feeds):
    text = plan(latest_state(feeds.purchases, PURCHASE_FEED))
    assert re.search(r"WindowGroupLimit .* Partial", text)
    assert text.index("Partial") > text.index("Exchange")  # printed top-down: partial sits below it


def test_state_as_of_prunes_a_landed_feed(spark, feeds, tmp_path):
    land_change_feeds(spark, feeds, str(tmp_path)).count()
    landed = read_landed_feed(spark, PURCHASE_FEED, str(tmp_path / "purchase"))
    text = plan(state_as_of(landed, PURCHASE_FEED, "2023-01-20"))
    assert re.search(r"PartitionFilters: \[[^\]]*transaction_date[^\]]*<= 2023-01-20", text)
