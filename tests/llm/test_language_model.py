"""Text probabilities against exact counts on small made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from chronofold.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string, path string"


def _texts():
    r = random.Random(5)
    after = {w: r.choices(range(300), k=3) for w in range(300)}
    texts = [None, "", " \t\n", "Ä ä A a", "word " * 5000]
    for _ in range(400):
        w, out = r.randrange(300), []
        for _ in range(r.randrange(1, 80)):
            out.append(f"W{w}" if r.random() < 0.1 else f"w{w}")
            w = r.choice(after[w]) if r.random() < 0.8 else r.randrange(300)
        texts.append(" ".join(out))
    return texts + texts[-20:]


def test_scores_equal_exact_counts_rounded_down(spark, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_TOKENS", 2000)
    monkeypatch.setattr(lm, "SHARD_TEXT", 10_000)
    texts = _texts()
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in lm.held_out_scores(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    tokens = [[b"", *(t or "").encode().lower().split(), b""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    one, two = Counter(), Counter()
    for found, out in zip(tokens, held):
        if not out:
            one.update(found[1:])
            two.update(zip(found, found[1:]))
    n, v = sum(one.values()), len(one)
    close, gain = 0, 0
    for i, found in enumerate(tokens):
        alone = [(one[w] + 0.5) / (n + 0.5 * (v + 1)) for w in found[1:]]
        seen = [max([t for t in lm.THRESHOLDS if t <= two[p]], default=0) for p in zip(found, found[1:])]
        new = [3 * max(one[h], 1) ** 0.85 for h in found]
        after = [(s + m * p) / (one[h] + m) for s, p, h, m in zip(seen, alone, found, new)]
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(found) - 1, sum(one[w] > 0 for w in found[1:]), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, alone)), abs=1e-9)
        close += r.score == pytest.approx(sum(map(math.log10, after)), abs=1e-9)
        gain += (r.score - r.base_score) * held[i]
    # a filter may be wrong about one pair in a hundred, so long texts are seldom exact
    assert len(got) == len(texts) and close > sum(0.99 ** (len(found) - 1) for found in tokens)
    assert gain > 100


def test_filter_gives_counts_back():
    keys = np.arange(50_000, dtype=np.uint32) * 7919
    counts = np.random.default_rng(0).zipf(1.5, 50_000).clip(1, 1 << 40)
    levels = lm.probe_filter(lm.build_filter(keys, counts), keys)
    exact = np.searchsorted(lm.THRESHOLDS, counts, side="right")
    assert (levels >= exact).all() and (levels == exact).mean() > 0.99
    assert (lm.probe_filter(lm.build_filter(keys, counts), keys + 1) > 0).mean() < 0.01


def test_no_texts_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lm.held_out_scores(none).count() == 0
    r = lm.score(spark.createDataFrame([(None, "a b", "", "")], SCHEMA), lm.train(none)).first()
    assert (r.doc_id, r.n_tokens, r.n_known, r.base_score) == (None, 3, 0, 0.0)
