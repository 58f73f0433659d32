"""Hard negatives against all pairs on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronofold.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string, part string"


def _all_pairs(rows, every):
    sound = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}

    def ranked(a, keep):
        scored = [(-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (label, v) in sound.items() if i != a and keep(label)]
        return sorted(scored)

    out = set()
    for a in (i for i in sound if i % every == 0):
        label = sound[a][0]
        others = ranked(a, lambda other: other != label)
        for p, pos in ranked(a, lambda other: other == label)[:5]:
            fits = [(i, -s) for s, i in others if 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, pos, k + 1, i, -p, s) for k, (i, s) in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("clusters, spread", [(4, 0.05), (40, 0.6)])
def test_equals_all_pairs(spark, monkeypatch, clusters, spread):
    monkeypatch.setattr(hn, "PART_BYTES", 8 * 8 * 100)  # several parts
    monkeypatch.setattr(hn, "TREE_ANCHORS", 7)
    r = np.random.default_rng(1)
    middle = r.normal(size=(clusters, 8))
    rows = [(i, int(r.integers(3)), [float(np.float32(x)) for x in middle[i % clusters] + spread * r.normal(size=8)]) for i in range(600)]
    rows[10:14] = [(10 + k, 1, rows[0][2]) for k in range(4)]  # ties
    rows += [(600, None, [1.0] * 8), (605, 1, None), (610, 1, [1.0, None]), (615, 1, [math.nan] * 8), (620, 1, [math.inf] * 8),
             (625, 1, []), (630, 1, [0.5]), (635, 1, [0.0] * 8)]
    df = spark.createDataFrame([(*x, "own", "own") for x in rows + rows[:50]], SCHEMA).repartition(5)
    got = [tuple(x) for x in hn.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    want = _all_pairs(rows, 5)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_large_components_are_exact(spark):
    rows = [(0, 1, [2.0**20 + 1, 3.0]), (1, 1, [2.0**20, 1.0]), (2, 2, [2.0**19, 7.0]), (3, 2, [2.0**19, 5.0])]
    df = spark.createDataFrame([(*x, "", "") for x in rows], SCHEMA)
    assert {tuple(x) for x in hn.hard_negatives(df, F.col("vec_id") == 0).collect()} == _all_pairs(rows, 10)


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_spare_rows_of_far_clusters():
    r = np.random.default_rng(2)
    anchors = np.rint(r.normal(size=(50, 4)) + [1000, 0, 0, 0])
    rows = np.rint(r.normal(size=(1000, 4)) * 3 + np.repeat([[0, 1000, 0, 0], [1000, 0, 0, 0]], 500, axis=0))
    scored = [len(near) for _, near, _ in hn.scores_in_windows(anchors, rows, lambda at, least: (900_000, 2_000_000))]
    assert sorted(scored)[25] == 500
