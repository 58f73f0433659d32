"""The corpus pipeline on small made-up tables in which every stage has something to do."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from chronofold.llm import mixing, token_files

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _text(rng, n=80):
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents, labels and a benchmark. Insults, copies and leaks are made up for the test."""
    rng, folder = np.random.default_rng(4), str(tmp_path_factory.mktemp("tables"))
    texts = {i: _text(rng) for i in range(200)}
    texts |= {i: _text(rng, 30) + " you zorgle " * 4 + _text(rng, 30) for i in range(200, 260)}
    items = [(i, " ".join(f"quiz{i}x{k}" for k in range(20))) for i in range(5)]
    texts |= {300 + i: f"{_text(rng, 40)} {item} {_text(rng, 40)}" for i, item in items}
    rows = [(i, t) for i, t in texts.items()] + [(400 + i, texts[i]) for i in range(10)]
    rows += [(7, texts[7]), (8, _text(rng)), (500, None), (501, ""), (None, _text(rng))]
    # The columns "score" and "slot" clash with names that operators use themselves.
    docs = [(i, t, [None, "a", "b"][k % 3], len(t or ""), "own", "own") for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long, score string, slot string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 260)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@needs_tokenizer
def test_every_stage_takes_effect(spark, tables, scratch):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == "token files"
    clean = set(range(200))
    assert not set(range(200, 260)) & set(kept["toxicity"]) and clean <= set(kept["toxicity"])
    once = kept["near duplicates"]
    assert clean <= set(once) and not set(range(400, 410)) & set(once) and once.count(7) == 1 and once.count(8) == 2
    assert set(once) - set(kept["benchmark decontamination"]) == set(range(300, 305))
    assert sorted(map(str, kept["token files"])) == sorted(map(str, kept["source mixing"]))
    assert corpus_pipeline.run(spark, tables).count() == len(kept["token files"])


@needs_tokenizer
def test_an_empty_corpus_gives_an_empty_result(spark, tables, scratch):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0


@needs_tokenizer
def test_token_files_keep_the_order_of_the_mix(spark, scratch):
    rng = np.random.default_rng(8)
    docs = spark.createDataFrame([(i, _text(rng, 20), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    mixing.mixed_texts(docs, block_words=20).write.parquet(f"{scratch}/mix")
    stored = spark.read.parquet(f"{scratch}/mix")
    ordered = [r.doc_id for r in stored.selectExpr("doc_id", "_metadata.file_name f", "_metadata.row_index r").orderBy("f", "r").collect()]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = token_files.read_documents(token_files.write_token_files(stored, tokenizer, f"file://{scratch}/ids", as_stored=True)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == ordered
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    texts, encoder = {r.doc_id: r.text for r in docs.collect()}, token_files.WordEncoder(tokenizer)
    whole = [r for r in rows if r.ids_crc32 == zlib.crc32(encoder.encode([texts[r.doc_id]])[0] + np.array([2], "<u4").tobytes())]
    assert len(whole) > 0.9 * len(rows)
    # Sources a, b and c weigh 1, 2 and 3, in every hundred documents as in all.
    for at in range(0, len(ordered) - 100, 100):
        share = np.bincount([i % 3 for i in ordered[at:at + 100]], minlength=3)
        assert np.abs(share - np.array([100, 200, 300]) / 6).max() <= 6
