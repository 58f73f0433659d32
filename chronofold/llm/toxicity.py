"""Toxicity scores from a weighted lexicon, matched by one Aho-Corasick pass.

Texts are folded first: lower case, look-alike letters of other alphabets to Latin ones,
and digits or signs that stand for letters inside a word. The lexicon is learned from
labelled documents: words, and word beginnings where many different words share one, that
are far more common in toxic documents. Hits inside an exception phrase do not count. The
sum of weights, by length, becomes a probability by a logistic curve fitted on the same
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofold.llm.text import words

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсхуіјѕԁһӏмтвнкαεορνικτυωӧ", "aeopcxyijsdhlmtbhkaeopviktuwo")) | {
    chr(0xFF41 + i): chr(97 + i) for i in range(26)}
#: Digits and signs that stand for letters.
LEET = dict(zip("013457@$!", "oieastasi"))
#: Harmless phrases that contain words which are often insults.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "rodeo clown", "stupid simple",
              "idiot proof", "pond scum", "soap scum", "sore loser rule")

_LEET_RUN = re.compile(r"(?:(?<=[^\W\d_])|(?<!\S))[013457@$!]+(?=[^\W\d_])")
_SEPARATORS = {ord(c): " " for c in "\t\n\r\x0b\x0c.,;:!?\"'`()[]{}<>|/\\*_~#%&+=-–—“”„«»…¿¡"}
_LOOKALIKES = {ord(a): b for a, b in HOMOGLYPHS.items()}
_LOOKALIKE_RUN = re.compile("[" + "".join(HOMOGLYPHS) + "]")


def fold(text: str | None) -> str:
    """A text for matching: folded words between single or more blanks, with one at each end."""
    out = (text or "").lower()
    if not out.isascii() and _LOOKALIKE_RUN.search(out):
        out = out.translate(_LOOKALIKES)
    out = _LEET_RUN.sub(lambda m: "".join(LEET[c] for c in m[0]), out)
    return f" {out.translate(_SEPARATORS)} "


@dataclass(frozen=True)
class ToxicityModel:
    """``entries``: folded patterns (a blank marks a word's edge) and weights."""

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    intercept: float
    slope: float

    def matcher(self) -> Matcher:
        return Matcher(self.entries, self.exceptions)

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * density)))


class Matcher:
    """The automaton; built in each task, as it can't be sent."""

    def __init__(self, entries: dict[str, float], exceptions: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (None, len(fold(phrase))))
        for pattern, weight in entries.items():
            self.automaton.add_word(pattern, (weight, len(pattern)))
        self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight found, scaled by length: the log of one plus the weight per thousand characters.
        Texts shorter than two hundred characters count as so long."""
        folded = fold(text)
        if not len(self.automaton):
            return 0.0
        hits, excused = [], []
        for end, (weight, length) in self.automaton.iter(folded):
            (excused if weight is None else hits).append((end - length + 1, end, weight))
        # In order of their starts, a hit is excused if a phrase that began by then reaches its end.
        total, reach, phrases = 0.0, -1, iter(sorted(excused, key=lambda span: span[0]))
        phrase = next(phrases, None)
        for start, end, weight in sorted(hits):
            while phrase is not None and phrase[0] <= start:
                reach, phrase = max(reach, phrase[1]), next(phrases, None)
            if reach < end:
                total += weight
        return math.log1p(1000 * max(total, 0.0) / max(len(folded), 200))


def _terms(folded: str, prefixes: range) -> set[str]:
    own = set(folded.split())
    return {f" {w} " for w in own} | {f" {w[:k]}" for w in own for k in prefixes if len(w) > k}


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_entries: int = 2_000,
                  prefixes: range = range(4, 7), exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Fit the model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most about ``max_documents`` labelled documents are used, picked by a hash of their
    doc_id; this bounds what is broadcast and collected. A term enters the lexicon when its
    surplus in toxic documents can't be chance, given how many terms there are. Without
    labelled documents of both kinds the lexicon is empty and every score is the same.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    total = marked.count()
    if total > max_documents:
        marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(1_000_000 * max_documents / total))
    # One of each group of near copies, by the least hash of its three-word windows: else the
    # words of a copied toxic document would look like signs of toxicity.
    found = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").withColumn("_words", words(F.col("text")))
    least = F.array_min(F.transform("_words", lambda w, i: F.xxhash64(
        w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2))))
    chosen = found.withColumn("_least", least).dropDuplicates(["_least"]).select("text", "toxic").checkpoint()
    sizes = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, exceptions, math.log((toxic + 1) / (clean + 1)), 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[label].update(_terms(fold(text), prefixes))
        for label, terms in found.items():
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(list(terms), pa.string()), "toxic": pa.array([label] * len(terms), pa.int32()),
                "n": pa.array(list(terms.values()), pa.int64())})

    counts = chosen.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    # Log-likelihood ratio of the term's split against that of all documents.
    t, c, n = F.col("t"), F.col("c"), F.col("t") + F.col("c")

    def part(x: Column, share: float) -> Column:
        return F.when(x > 0, x * F.log(x / (n * F.lit(share)))).otherwise(0.0)

    surplus = 2 * (part(t, toxic / (toxic + clean)) + part(c, clean / (toxic + clean)))
    weight = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    rows = counts.where("t > 2").select("term", "t", surplus.alias("g"), weight.alias("w")).where(
        "w > 2 and g > 30").orderBy(F.desc("g"), "term").limit(max_entries).collect()
    whole = {r.term: r for r in rows if r.term.endswith(" ")}
    entries: dict[str, float] = {}
    for r in sorted((r for r in rows if not r.term.endswith(" ")), key=lambda r: (len(r.term), r.term)):
        most = max((w.t for k, w in whole.items() if k.startswith(r.term)), default=0)
        if r.t > 1.5 * most and not any(r.term.startswith(e) for e in entries):
            entries[r.term] = r.w
    entries |= {k: r.w for k, r in whole.items() if not any(k.startswith(e) for e in entries)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(entries, exceptions)
        for batch in batches:
            yield pd.DataFrame({"x": [matcher.density(x) for x in batch["text"]], "y": batch["toxic"]})

    fitted = chosen.mapInPandas(measure, "x double, y int").toPandas()
    return ToxicityModel(entries, exceptions, *_logistic(fitted["x"].to_numpy(), fitted["y"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a small penalty on the slope."""
    rows, beta, penalty = np.stack([np.ones_like(x), x]), np.zeros(2), np.diag([1e-6, ridge])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(beta @ rows, -30, 30)))
        slope = rows @ (y - p) - penalty @ beta
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)) @ rows.T + penalty, slope)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), replacing a column of that name. Null and empty texts score as
    texts without any hit. Rows are scored where they are, one by one."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = model.matcher()
        for batch in texts:
            yield pd.Series(model.probability(np.array([matcher.density(t) for t in batch], float)))

    return docs.withColumn("score", score(F.col(text)))


def held_out() -> Column:
    """Documents that no model learns from: a fifth, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learned from the labels that are not held out."""
    model = learn_lexicon(docs, labels.where(~held_out()))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half."""
    model = learn_lexicon(docs, labels.where(~held_out()))
    return score_documents(docs.withColumnRenamed("score", "_own") if "score" in docs.columns else docs, model).where(
        "score < 0.5").select(*[F.col("_own").alias("score") if c == "score" else F.col(c) for c in docs.columns])
