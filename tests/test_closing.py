"""The rules that the closing reports keep, on small made-up purchases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chronofold.operators import closing
from chronofold.operators.state import state_as_of
from chronofold.spec import COST_SCHEMA
from scenario import EXTRAS, ITEMS, PURCHASES, d, extra, frames, item, purchase, ts

# 404 moves from April and one subsidiary to May and the other on the same day, after April's close.
MOVED = [purchase(404, 31, 12, None, "2023-04-29", "2023-04-30", "APROVADA", "2023-04-30 10:00:00"),
         purchase(404, 31, 12, None, "2023-04-29", "2023-05-03", "APROVADA", "2023-06-10 10:00:00")]
MOVED_EXTRAS = [extra(404, "nacional", "2023-04-30 11:00:00"), extra(404, "internacional", "2023-06-10 11:00:00")]
LAST = dt.date(2023, 6, 10)


@pytest.fixture(scope="module")
def feeds(spark):
    items = [*ITEMS, item(12, 404, 504, 1, 10.0, "2023-04-30 10:30:00")]
    return frames(spark, PURCHASES + MOVED, items, EXTRAS + MOVED_EXTRAS)


def _cost(pid, vat, instalment, at):
    return (pid, 202304, vat, instalment, d("2023-09-01"), ts(at), ts(at).date())


def test_parts_wait_until_a_header_of_any_age_lands(spark):
    late = purchase(303, 33, 11, 7004, "2023-05-01", None, "APROVADA", "2023-04-01 20:00:00")[:-1] + (d("2023-05-01"),)
    feeds = frames(spark, [late], ITEMS[3:] * 2, EXTRAS[2:])
    costs = spark.createDataFrame([_cost(303, 1.0, 1.0, "2023-04-27 10:00:00"), _cost(None, 1.0, 1.0, "2023-04-27 10:00:00")], COST_SCHEMA)
    row, = closing.parts_without_header(*feeds, costs, d("2023-04-30")).collect()
    assert tuple(row) == (303, ["product_item", "order_transaction_cost_hist"], d("2023-04-27"), 3, Decimal("45.50"))
    assert closing.parts_without_header(*feeds, costs, d("2023-05-01")).count() == 0
