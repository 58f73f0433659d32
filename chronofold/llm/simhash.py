"""Near duplicates by SimHash: fingerprints, pigeonhole blocks, and connected components.

A fingerprint is cut into six blocks. Two fingerprints that differ in at most two bits
agree on at least four of the six, so every close pair meets under one of the fifteen
choices of four blocks. A choice fixes 42 bits or more: at most 22 are left free, so a group
never holds more than 2**22 different fingerprints (32 MB), however many documents share
them. Documents are folded into different fingerprints before anything is grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.llm.text import join_bounded

BLOCK_BITS = (11, 11, 11, 11, 10, 10)
SEED = 42
#: Shingles hashed before their bits are summed, to bound memory on very long texts.
SLICE = 1 << 18
#: Documents to drop up to which their ids are broadcast (under 50 MB).
MOST_BROADCAST = 1_000_000
#: Groups up to this size compare all their pairs; larger ones look up every flip of the free bits.
PAIRWISE = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number.

    A-Z are lower-cased; words are split at ASCII white space. A text of fewer words than a
    shingle is one shingle; without words the fingerprint is 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(found))
    firsts, lasts = starts[: len(found) - k + 1].tolist(), ends[k - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(firsts), SLICE):
        h = np.array([digest(joined[a:b], SEED) for a, b in zip(firsts[at:at + SLICE], lasts[at:at + SLICE])], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(firsts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``fp``: the fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn("fp", fp(F.col(text))).drop(text)


def _choices() -> list[int]:
    """For each way to choose four blocks, the mask of their bits."""
    edges = np.cumsum((0, *BLOCK_BITS)).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, 4)]


def link_group(values: np.ndarray, free_bits: list[int], max_bits: int) -> np.ndarray:
    """For each of a group's sorted different fingerprints, the least one that it reaches
    over links of at most ``max_bits`` bits inside the group."""
    n = len(values)
    if n <= PAIRWISE:
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits, 1))
    else:
        found = []
        for r in range(1, max_bits + 1):
            for bits in combinations(free_bits, r):
                other = values ^ np.uint64(sum(1 << b for b in bits))
                at = np.minimum(np.searchsorted(values, other), n - 1)
                here = np.nonzero((values[at] == other) & (other > values))[0]
                found.append(np.stack([here, at[here]]))
        a, b = np.concatenate(found, axis=1)
    least = np.arange(n)
    while True:  # smallest label over links, then labels of labels
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = np.minimum(new, new[new])
        if (new == least).all():
            return values[least]
        least = new


def close_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a`` < ``b`` as unsigned numbers) that connect all different fingerprints within ``max_bits`` bits.

    ``fps`` has a column ``fp`` without repeats. Inside a group each fingerprint links to
    the least one it reaches, which connects the same sets as all pairs would.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the blocks find pairs of at most two differing bits")
    masks = _choices()
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "fixed"))
    groups = keys.groupBy("choice", "fixed").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for choice, members in zip(batch["choice"], batch["fps"]):
                values = np.sort(np.asarray(members, np.int64).view(np.uint64))
                free = [b for b in range(64) if not masks[choice] >> b & 1]
                root = link_group(values, free, max_bits)
                far = root != values
                if far.any():
                    yield pd.DataFrame({"a": root[far].view(np.int64), "b": values[far].view(np.int64)})

    return groups.select("choice", "fps").mapInPandas(link, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable, as signed numbers) for every node of ``links`` (a, b).

    Rounds of large-star and small-star: every node points its larger neighbours, then its
    smaller ones, at the least neighbour. The links shrink to stars in a few rounds. Each
    round is a checkpoint, so lost executors cost one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("sum(cast(xxhash64(u, v) as decimal(38,0)))")).first())

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        small_least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(small_least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            small_least.select("u", "m"))
        edges = small.where("u != v").distinct().checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id reachable over
    fingerprints that differ in at most ``max_bits`` bits, and ``root``, which tells groups
    apart also where rows of different groups share a doc_id.

    Null and empty texts have fingerprint 0 and form a group like any other; rows that
    repeat stay rows of their own; an empty table gives an empty result.
    """
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words).checkpoint()
    own = marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")).checkpoint()
    parts = connected_components(close_links(own.select("fp"), max_bits)).checkpoint()
    linked = own.join(parts, own["fp"] == parts["node"]).select("fp", "root", "least_id")
    heads = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    grouped = linked.join(heads, "root").select("fp", "root", "component_id")
    per_fp = own.join(grouped, "fp", "left").select("fp", F.coalesce("component_id", "least_id").alias("component_id"),
                                                    F.coalesce("root", "fp").alias("root"))
    return marked.join(per_fp, "fp").select("doc_id", "fp", "component_id", "root")


def document_components(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group, one with the smallest doc_id.

    Rows that share a doc_id are told apart by their fingerprints, so a text stays if no other row
    has it, whatever its doc_id. Rows without a doc_id can't be told apart and all stay.
    """
    groups = near_duplicates(docs)
    by_id = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("_gone"), F.count("*").alias("_n")).where(
        "_gone or _n > 1").checkpoint()
    marked = join_bounded(docs, by_id, ["doc_id"], "left", MOST_BROADCAST)
    out = marked.where("_n is null").select(*docs.columns)
    if by_id.where("_n > 1").limit(1).count():
        rows = fingerprints(marked.where("_n > 1").select(F.struct(*docs.columns).alias("row"), "text"))
        heads = groups.where("doc_id = component_id").select("doc_id", "fp", "root").distinct()
        first = rows.withColumn("doc_id", F.col("row.doc_id")).join(heads, ["doc_id", "fp"]).dropDuplicates(["root"])
        out = out.union(first.select("row.*"))
    return out
