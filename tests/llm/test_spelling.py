"""Spelling variants against all pairs of small made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from chronofold.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def _one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _all_pairs(texts, least_length=7):
    lowered = (re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts)
    n = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= least_length)
    n = {w: k for w, k in n.items() if k >= 2}
    near = defaultdict(list)
    for a in n:
        near[a] = sorted((-n[b], b) for b in n if abs(len(a) - len(b)) < 2 and _one_apart(a, b))
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def _words(alphabet, count, lengths):
    r = random.Random(3)
    made = ["".join(r.choices(alphabet, k=r.choice(lengths))) for _ in range(count)]
    for w in list(made):  # and others one or two edits away
        at = r.randrange(len(w))
        made += [w[:at] + w[at + 1:], w[:at] + r.choice(alphabet) + w[at + 1:], w[:at] + r.choice(alphabet) + w[at:]]
    return [w for i, w in enumerate(made) for _ in range((2, 2, 30, 400, 5)[i % 5])]


def _check(spark, texts):
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    got = [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    want = _all_pairs(texts)
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(r[1] != r[2] and r[1] is not None for r in want) > 5  # forms of forms


def test_equals_all_pairs(spark):
    words = _words("ab", 120, [7, 8, 9]) + _words("abcdeéÿ", 200, [7, 8, 9, 12]) + _words("ab", 40, [39, 40, 41])
    words += ["a" * k for k in range(35, 60) for _ in range(2)] + ["b" * 2000, "b" * 2001, "b" * 1999 + "c"] * 2
    _check(spark, [None, "", "12 7", "Wörter WÖRTER wörter", "once-only", *[" ".join(words[i::40]) for i in range(40)], *["Aaaaaaaa9bbbbbbbB"] * 3])


def test_crowded_nodes_are_spread(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HOT_STATES", 10)
    _check(spark, [" ".join(_words("abc", 150, [7, 8, 9]))])


def test_other_lengths_and_empty_tables(spark):
    texts = ["cat cat cart cart cut cut car car at at dogs dog dog"]
    rows = spark.createDataFrame([(1, texts[0], "", "")], SCHEMA)
    assert {tuple(r) for r in spelling.spelling_variants(rows, least_length=3).collect()} == _all_pairs(texts, 3)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
