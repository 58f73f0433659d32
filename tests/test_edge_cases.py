"""Hand-written edge cases of the versioning rules, on tiny made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
from chronofold.operators.state import latest_state
from chronofold.spec import PURCHASE_FEED
from scenario import  purchase


def _p(status="APROVADA", released="2023-01-02", at="2023-01-02 10:00:00", buyer=1, pid=7, item_key=70):
    return purchase(pid, buyer, item_key, 9, "2023-01-01", released, status, at)


def test_ties_pick_the_same_winner_in_any_input_order(spark):
    tied = [_p(buyer=b, at="2023-01-02 10:00:00") for b in (3, 1, 2, None)]
    winners = set()
    for seed in range(4):
        random.Random(seed).shuffle(tied)
        df = spark.createDataFrame(tied, PURCHASE_FEED.schema).repartition(3)
        winners.add(latest_state(df, PURCHASE_FEED).first().buyer_id)
    assert winners == {3}
