"""Each data-quality check passes on clean history and fails on its own fault.

The faults are made up for the tests and injected into a clean history built
from the sf0.001 feeds, each on a different purchase.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofold.operators import quality
from chronofold.plans.load import Feeds
from chronofold.spec import HISTORY_SCHEMA

LAST_DAY = dt.date(2023, 3, 31)


def _pick(h, n=1, where="version_number >= 2"):
    return [r.purchase_id for r in h.where(where).select("purchase_id").distinct().orderBy("purchase_id").limit(n).collect()]


def _set(h, pid, version, **cols):
    hit = (F.col("purchase_id") == pid) & (F.col("version_number") == version)
    return h.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in cols.items()})


def _gate(h, day=LAST_DAY):
    return {r.check: r for r in quality.quality_gate(h, day).collect()}


def _day_rows(n, day, kind="INITIAL"):
    return [(i, 1, kind, day) for i in range(n)]


def _history_of(spark, rows):
    schema = T.StructType([HISTORY_SCHEMA["purchase_id"], HISTORY_SCHEMA["version_number"],
                           HISTORY_SCHEMA["version_type"], HISTORY_SCHEMA["transaction_date"]])
    df = spark.createDataFrame(rows, schema)
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in HISTORY_SCHEMA.fields])


def _assert_warnings_never_block(gate):
    failed_blocking = sum(1 for r in gate.values() if r.severity == "BLOCKING" and r.check != "gate" and not r.ok)
    assert gate["gate"].violations == failed_blocking


def _quiet_days_then(spark, quiet_days, rows_on_day, day):
    quiet = [(1000 + k, 1, "INITIAL", day - dt.timedelta(days=k + 1)) for k in range(quiet_days)]
    return _history_of(spark, quiet + _day_rows(rows_on_day, day))


def test_volume_spike_fires_only_above_the_factor(spark):
    d = dt.date(2023, 1, 11)
    # Six quiet days of one row and 15 rows on D: the mean is (6 + 15) / 7 = 3, exactly a fifth.
    exact = quality.dq_volume_spike(_quiet_days_then(spark, 6, 15, d), d).first()
    assert (exact.versions, exact.window_mean, exact.fired) == (15, 3.0, False)
    # One more row on D: 16 > 5 x 22 / 7.
    assert quality.dq_volume_spike(_quiet_days_then(spark, 6, 16, d), d).first().fired
    # Nine quiet days and 20 rows: 20 > 5 x 2.9.
    assert quality.dq_volume_spike(_quiet_days_then(spark, 9, 20, d), d).first().fired
    gate = {r.check: r for r in quality.quality_gate(_quiet_days_then(spark, 9, 20, d), d).collect()}
    assert gate["dq_volume_spike"].violations == 1
    _assert_warnings_never_block(gate)


def test_restatement_rate(spark):
    d = dt.date(2023, 2, 1)
    nine = _history_of(spark, _day_rows(9, d, "RESTATEMENT"))
    assert not quality.dq_restatement_rate(nine, d).first().fired
    half = _history_of(spark, _day_rows(5, d, "RESTATEMENT") + [(100 + i, 1, "INITIAL", d) for i in range(5)])
    row = quality.dq_restatement_rate(half, d).first()
    assert row.fired and (row.versions, row.restatements) == (10, 5)
    gate = {r.check: r for r in quality.quality_gate(half, d).collect()}
    assert gate["dq_restatement_rate"].violations == 1
    _assert_warnings_never_block(gate)
