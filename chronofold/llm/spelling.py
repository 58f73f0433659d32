"""Spelling variants: words one edit apart, found by walking all words down a shared trie at once.

The trie is a distributed edge table. A state says how much of a word is left, at which node
it stands and whether its one edit is spent. Each round joins all states with the edges of
their nodes; states that spent their edit and end where another word ends are neighbours.

Words enter halfway down, because a pair that differs in its first half is found in the trie
of reversed words. The crowded top of the trie is never walked, and where only one word lies
below an edge, the rest is compared at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.functions.columns import salt_hot_keys
from chronofold.llm.text import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it hands them on.
MOST_COUNTED = 500_000
#: Words over this length, in which a trie would be deep, are matched by what is left without one letter.
LONG = 40
#: States at one node, beyond which they are spread over several tasks.
HOT_STATES = 200_000


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for runs of letters with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def rows() -> pa.RecordBatch:
            kept = [(w, n) for w, n in seen.items() if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(LETTERS.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(seen) > MOST_COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word's ``id``, and its letters ``s`` forwards (``way`` 0) and backwards (1)."""
    return words.select(F.xxhash64("word").alias("id"), F.length("word").alias("size"), F.posexplode(
        F.array("word", F.reverse("word"))).alias("way", "s"))


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges of both tries from the middle of the words down, where more than one word passes the upper node.

    An edge has the letter ``c``, the lower node ``child``, how many words pass it (``below``), the
    word that ends there (``ends``), a word below and the rest of it (``one`` and ``tail``; the
    only one if ``below`` is 1), and which lengths and next letters remain, as bits.
    """
    # a word's end counts as an edge (c is 0) until the crowded nodes are known
    steps = _both_ways(words).withColumn("k", F.explode(F.expr("sequence((size - 1) div 2, size)"))).selectExpr(
        "id", "xxhash64(way, left(s, k)) node", "ascii(substring(s, k + 1, 1)) c",
        "xxhash64(way, left(s, k + 1)) child", "substring(s, k + 2) rest")
    edges = steps.groupBy("node", "c").agg(
        F.max("child").alias("child"), F.count("*").alias("below"), F.max("id").alias("one"), F.max(F.xxhash64("rest")).alias("tail"),
        F.max(F.expr("if(rest = '', id, null)")).alias("ends"), F.expr("bit_or(shiftleft(1L, length(rest)))").alias("lengths"),
        F.expr("bit_or(if(rest = '', 0L, shiftleft(1L, ascii(rest) % 64)))").alias("letters"))
    crowded = edges.groupBy("node").agg(F.sum("below").alias("through")).where("through > 1").select("node")
    return edges.where("c <> 0").join(crowded, "node", "left_semi")


def _short_pairs(words: DataFrame) -> DataFrame:
    """Pairs of word ids that one replaced or inserted letter apart, by walking the tries."""
    edges = trie_edges(words).withColumnRenamed("node", "at").checkpoint()
    states = _both_ways(words).selectExpr("id", "substring(s, size div 2 + 1) rest", "xxhash64(way, left(s, size div 2)) node", "0 edits")
    states, found = stored(states), []
    while not states.isEmpty():
        here, below = salt_hot_keys(states, "node", "id", edges, "at", HOT_STATES)
        met = here.join(below.withColumnRenamed("_salt", "_copy"), F.expr("node = at and _salt = _copy and (edits = 0 or ascii(rest) = c)"))
        tried = met.withColumn("next", F.explode(F.expr("""case
            when ascii(rest) = c then array(struct(substring(rest, 2) as rest, edits as edits))
            when rest = '' then array(struct(rest as rest, 1 as edits))
            else array(struct(substring(rest, 2) as rest, 1 as edits), struct(rest as rest, 1 as edits)) end""")))
        moved = tried.selectExpr(
            "id", "next.rest", "child node", "next.edits", """case
            when next.edits = 0 then null
            when below = 1 then if(xxhash64(next.rest) = tail, one, null)
            when next.rest = '' then ends end near""",
            """below > 1 and (next.edits = 0 or next.rest <> '' and getbit(lengths, length(next.rest)) = 1
                              and getbit(letters, ascii(next.rest) % 64) = 1) goes_on""")
        moved = stored(moved.where("near is not null or goes_on").drop("goes_on"))
        found.append(moved.where("near is not null").select("id", "near"))
        states = moved.where("near is null").drop("near")
    pairs = words.selectExpr("xxhash64(word) id", "id near").limit(0) if not found else found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _shortened(word: str) -> np.ndarray:
    """Hashes of a word and of what is left of it without each one of its letters, each with its length mixed in."""
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(letters), base, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(base, -1, 1 << 64))
    whole = sums[-1:] ^ np.uint64(len(letters))
    return np.unique(np.concatenate([whole, without ^ np.uint64(len(letters) - 1)])).view(np.int64)


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ids of long words: two words one edit apart are equal once each has lost at most one letter."""
    @F.pandas_udf("array<long>")
    def shortened(column: pd.Series) -> pd.Series:
        return column.map(_shortened)

    keys = words.select("word", F.explode(shortened("word")).alias("key"))
    other = keys.withColumnRenamed("word", "other")
    return keys.join(other, "key").where("word < other and levenshtein(word, other, 1) = 1").selectExpr(
        "xxhash64(word) id", "xxhash64(other) near")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter apart, both ways round, as ``id`` and ``near``.

    Ids are 64-bit hashes of the words. ``words`` should be a checkpoint, without repeats.
    """
    pairs = _short_pairs(words.where(F.length("word") <= LONG)).union(_long_pairs(words.where(F.length("word") >= LONG)))
    return pairs.union(pairs.select("near", "id")).distinct()


def spelling_variants(docs: DataFrame, least_length: int = 7, least_n: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the common spelling that it is a rare variant of.

    Words are runs of Latin letters of at least ``least_length`` letters that occur at least
    ``least_n`` times. ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null; ``root`` is where
    forms of forms end, the word itself if it has none. Also ``n``, ``n_near`` (words one edit
    away) and ``form_n``.

    Null and empty texts have no words; repeated rows count again; other columns are ignored.
    """
    if least_length < 3:
        raise ValueError("the tries are entered halfway, which needs words of three letters")
    words = count_words(docs, least_length).where(F.col("n") >= least_n).checkpoint()
    known = words.select(F.xxhash64("word").alias("near"), F.struct((-F.col("n")).alias("minus_n"), "word").alias("w"))
    best = near_words(words).join(known, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("w").alias("w"))
    named = words.join(best, F.xxhash64("word") == F.col("id"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("w.minus_n") >= F.col("n") * ratio, F.col("w")).alias("w")).select(
        "word", F.col("w.word").alias("form"), "n", "n_near", (-F.col("w.minus_n")).alias("form_n")).checkpoint()
    roots = named.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:  # follow twice as many forms each time; a form is more frequent than its word, so there are no circles
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        longer = stored(longer)
        if longer.where("further is not null").isEmpty():
            break
        roots = longer.drop("further")
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
