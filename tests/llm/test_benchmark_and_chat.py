"""Benchmark search and chat templates, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from chronofold.llm import chat_template, decontamination


def test_benchmark_items_are_found_also_when_reworded(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choice(vocabulary, 30)) for _ in range(12)]
    clean = [(i, " ".join(rng.choice(vocabulary, 300))) for i in range(60)]
    reworded = items[2].split()
    reworded[3:22:3] = ["other"] * len(reworded[3:22:3])
    leaks = [(100, clean[0][1] + " " + items[0] + " " + clean[1][1]), (101, items[1].upper()), (102, clean[2][1] + " " + " ".join(reworded))]
    docs = spark.createDataFrame([*clean, *leaks, (200, None), (201, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (None, "x")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_text(docs, bench).collect()} == {(100, 0), (101, 1), (102, 2)}
    assert decontamination.drop_benchmark_text(docs, bench).count() == len(clean) + 2
    assert decontamination.find_benchmark_text(docs, bench.limit(0)).count() == 0


def test_benchmark_items_are_found_with_marks_around_their_words(spark):
    rng = np.random.default_rng(4)
    items = [" ".join(rng.choice([f"w{i}" for i in range(3000)], 30)) for _ in range(12)]
    marked = " ".join(("{}?", "({})", "\"{}\"", "{};")[i % 4].format(w) for i, w in enumerate(items[3].split()))
    docs = spark.createDataFrame([(1, marked), (2, "w1 other words")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_text(docs, bench).collect()] == [(1, 3)]


def test_benchmark_items_are_found_that_a_third_of_all_documents_hold(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choice(vocabulary, 30)) for _ in range(12)]
    own = [[" ".join(rng.choice(vocabulary, 100)) for _ in range(2)] for _ in range(90)]
    docs = spark.createDataFrame([(i, f"{a} {items[5] if i % 3 == 0 else ''} {b}") for i, (a, b) in enumerate(own)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_text(docs, bench).collect()} == {(i, 5) for i in range(0, 90, 3)}


def test_heaviest_common_subsequence():
    weight = np.array([1.0, 2.0, 4.0])
    assert decontamination.overlap(np.array([0, 1, 2]), np.array([2, 0, -1, 1]), weight) == pytest.approx(4 / 7)


# Made-up chat turns that look like the template's own marks.
TRICKY = ["<turn>", "a\\", "\\</turn>", "<says>\n</turn>\\\\", "", None]


def test_conversations_read_back_as_written(spark, monkeypatch):
    monkeypatch.setattr(chat_template, "PART_CHARS", 20)
    turns = [(c, i, role, text) for c in (1, 2) for i, text in enumerate(TRICKY) for role in ("user", "assistant")]
    rows = chat_template.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ordered = [(role, text or "") for text in TRICKY for role in ("assistant", "user")]
    whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in ordered).encode()).hexdigest()
    loss = "".join(t for r, t in ordered if r == "assistant")
    assert {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == {
        (c, 12, whole, len(loss), hashlib.sha256(loss.encode()).hexdigest()) for c in (1, 2)}


def test_templates_fold_constants_and_stay_in_their_box():
    render = chat_template.compile_template('{{ "a" ~ "b" | upper }}{% for m in messages %}{% if not m.text %}-{% elif m.role != "x" %}{{ m.text }}{% else %}X{% endif %}{% endfor %}')
    assert "".join(t for t, _ in render({"messages": [{"role": "x", "text": "1"}, {"role": "y", "text": "2"}, {"role": "y", "text": ""}]})) == "aBX2-"
    for bad in ("{{ m.__class__ }}", "{{ open('x') }}", "{% import os %}", "{{ m.text | eval }}", "{% for m in messages %}"):
        with pytest.raises(ValueError):
            chat_template.compile_template(bad)
