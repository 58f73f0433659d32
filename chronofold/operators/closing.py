"""Reports for closing a period: what was known when, what has moved since, and what is still missing.

The reports on the version history treat it as a ledger. A version brings its amount to where
it lies and takes its predecessor's amount away from where that lay, on the day it became
known. Sums over the ledger then give any past state and every change, without a snapshot
for each day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofold.operators.facts import money
from chronofold.operators.state import through_day
from chronofold.spec import COST_FEED, EXTRA_INFO_FEED, ITEM_FEED, PURCHASE_FEED, VERSION_INITIAL, VERSION_LATE_ARRIVAL, VERSION_RESTATEMENT

SUM = "decimal(28,2)"


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM)


def gmv_ledger(history: DataFrame) -> DataFrame:
    """``gmv_date``, ``subsidiary``, ``amount`` and ``purchases`` (1 or -1) that each version adds or
    takes away, with the ``known_on`` day and the ``version_type``. Versions without a GMV date lie nowhere."""
    before = Window.partitionBy("purchase_id").orderBy("version_number")
    place = F.struct("gmv_date", "subsidiary", F.col("gmv_amount").cast(SUM).alias("amount"), F.lit(1).alias("purchases"))
    # Looked up column by column: a struct would be made, and moved, beside the columns it is made of.
    left = {c: F.lag(c).over(before) for c in ("gmv_date", "subsidiary", "gmv_amount")}
    moves = history.select(
        "version_type", F.col("transaction_date").alias("known_on"),
        F.array(place, F.struct(left["gmv_date"].alias("gmv_date"), left["subsidiary"].alias("subsidiary"),
                                (-left["gmv_amount"].cast(SUM)).cast(SUM).alias("amount"), F.lit(-1).alias("purchases"))).alias("moves"))
    return moves.select("version_type", "known_on", F.inline("moves")).where("gmv_date is not null")


def gmv_daily_changes(history: DataFrame) -> DataFrame:
    """What each ingestion day (``known_on``) changed in the daily ``gmv`` and ``purchases`` of a
    release ``date`` and ``subsidiary``. Summed up to a day, the changes give the daily GMV as of that day."""
    return gmv_ledger(history).groupBy("known_on", F.col("gmv_date").alias("date"), "subsidiary").agg(
        _total(F.col("amount")).alias("gmv"), F.sum("purchases").alias("purchases")).where("gmv != 0 or purchases != 0")


def gmv_close_reconciliation(history: DataFrame) -> DataFrame:
    """Each release month's GMV by subsidiary at the month's close and now, and what changed in between.

    Changes after the close are split by the type of the version that made them. The opening
    figure and the three changes add up to the figure of now in every row, also when a purchase
    moves to another month and subsidiary at once.
    """
    month = F.trunc("gmv_date", "month")
    late = F.col("known_on") > F.last_day("gmv_date")

    def after_close(kind: str) -> Column:
        return _total(F.when(late & (F.col("version_type") == kind), F.col("amount")))

    return gmv_ledger(history).groupBy(month.alias("month"), "subsidiary").agg(
        _total(F.when(~late, F.col("amount"))).alias("gmv_at_close"), after_close(VERSION_INITIAL).alias("new_purchases"),
        after_close(VERSION_LATE_ARRIVAL).alias("late_arrivals"), after_close(VERSION_RESTATEMENT).alias("restatements"),
        _total(F.col("amount")).alias("gmv_now")).orderBy("month", "subsidiary")


def gmv_settling_curve(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The share of release days' final GMV that is known after 0, 1, 2, ... days.

    A lag of k days takes in the release days from ``first_day`` on that lie at least k days
    before ``last_day``. A change known ``lag`` days after its release day thus counts for lags
    from there to the release day's age, so it enters a running sum once and leaves it once.
    """
    age = F.date_diff(F.lit(last_day), "gmv_date")
    lag = F.greatest(F.date_diff("known_on", "gmv_date"), F.lit(0))
    daily = gmv_ledger(history).where(F.col("gmv_date").between(F.lit(first_day), F.lit(last_day))).groupBy(
        lag.alias("lag"), age.alias("age")).agg(F.sum("amount").alias("amount"))
    none = F.lit(0).cast("decimal(38,2)")
    steps = daily.select(F.inline(F.array(
        F.struct(F.col("lag").alias("lag_days"), F.col("amount").alias("known"), none.alias("final")),
        F.struct(F.lit(0).alias("lag_days"), none.alias("known"), F.col("amount").alias("final")),
        F.struct((F.col("age") + 1).alias("lag_days"), (-F.col("amount")).alias("known"), (-F.col("amount")).alias("final")))))
    lags = history.sparkSession.range((last_day - first_day).days + 1).select(
        F.col("id").cast("int").alias("lag_days"), none.alias("known"), none.alias("final"))
    per_lag = steps.unionByName(lags).groupBy("lag_days").agg(F.sum("known").alias("known"), F.sum("final").alias("final"))
    so_far = Window.orderBy("lag_days")  # one row a day
    curve = per_lag.select("lag_days", F.sum("known").over(so_far).cast(SUM).alias("gmv_known"),
                           F.sum("final").over(so_far).cast(SUM).alias("gmv_final"))
    settled = F.col("gmv_known").cast("double") / F.expr("nullif(cast(gmv_final as double), 0)")
    return curve.where(F.col("lag_days") <= (last_day - first_day).days).withColumn("settled", settled).orderBy("lag_days")


def gmv_metric_rollup(facts: DataFrame) -> DataFrame:
    """GMV, purchases and distinct buyers by release month, subsidiary and producer, with all subtotals.

    ``level`` tells a subtotal from a group whose producer is not known. Buyers are counted
    afresh at each level, since one buyer may buy in several groups.
    """
    dated = facts.where("gmv_date is not null").withColumn("month", F.trunc("gmv_date", "month"))
    keys = ["month", "subsidiary", "producer_id"]
    grouped = dated.groupingSets([[], keys[:1], keys[:2], keys], *keys).agg(
        F.grouping_id().alias("left_out"), _total(F.col("gmv_amount")).alias("gmv"),
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("buyer_id").alias("buyers"))
    level = F.expr("case left_out when 0 then 'producer' when 1 then 'subsidiary' when 3 then 'month' else 'total' end")
    return grouped.where("purchases > 0").select(level.alias("level"), *keys, "gmv", "purchases", "buyers")


def parts_without_header(purchases: DataFrame, items: DataFrame, extras: DataFrame, costs: DataFrame, day: dt.date) -> DataFrame:
    """Purchases of which some part has landed by ``day`` but no header: which parts, since when, and the item's value.

    All four feeds go through one aggregation by purchase. A header of any age ends the wait.
    """
    image = F.struct(ITEM_FEED.ts, ITEM_FEED.day, *ITEM_FEED.tie_break_columns(["purchase_id"]))
    parts = {"product_item": (items, ITEM_FEED), "purchase_extra_info": (extras, EXTRA_INFO_FEED),
             "order_transaction_cost_hist": (costs, COST_FEED), None: (purchases, PURCHASE_FEED)}
    rows = [through_day(feed, spec, day).where("purchase_id is not null").select(
        "purchase_id", F.lit(name).cast("string").alias("part"), F.col(spec.day).alias("landed"),
        *([image.alias("item")] if spec is ITEM_FEED else [])) for name, (feed, spec) in parts.items()]
    landed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).groupBy("purchase_id").agg(
        *[F.bool_or(F.col("part").eqNullSafe(F.lit(name))).alias(f"has_{name}") for name in parts],
        F.min("landed").alias("first_landed"), F.max("item").alias("item"))
    there = F.array(*[F.when(F.col(f"has_{name}"), F.lit(name)) for name in parts if name])
    return landed.where("not has_None").select(
        "purchase_id", F.array_compact(there).alias("components"), "first_landed",
        F.date_diff(F.lit(day), "first_landed").alias("days_waiting"), money(F.col("item.purchase_value")).alias("waiting_value"))


def cost_adjusted_gmv(facts: DataFrame, cost_state: DataFrame) -> DataFrame:
    """Daily GMV by subsidiary less the VAT and instalment costs of eligible purchases.

    ``cost_state`` has one row per purchase, its newest costs. They fall on the purchase's GMV
    date and may exceed its value; a refunded or cancelled purchase bears none.
    """
    borne = {"vat_cost": "order_transaction_cost_vat_value", "installment_cost": "order_transaction_cost_installment_value"}
    costs = cost_state.select("purchase_id", *[money(F.col(source)).alias(name) for name, source in borne.items()])
    joined = facts.where("gmv_date is not null").select("purchase_id", "gmv_date", "subsidiary", "gmv_amount", "is_gmv_eligible").join(
        costs, "purchase_id", "left")
    daily = joined.groupBy(F.col("gmv_date").alias("date"), "subsidiary").agg(
        _total(F.col("gmv_amount")).alias("gmv"), *[_total(F.when(F.col("is_gmv_eligible"), F.col(name))).alias(name) for name in borne],
        F.count(F.lit(1)).alias("purchases"))
    net = (F.col("gmv") - F.col("vat_cost") - F.col("installment_cost")).cast(SUM)
    return daily.select("date", "subsidiary", "gmv", *borne, net.alias("net_gmv"), "purchases").orderBy("date", "subsidiary")
