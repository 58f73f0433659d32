"""Find benchmark passages in a corpus, also reworded ones, by latent semantic retrieval.

1. Documents are cut into passages, and each passage is reduced to the benchmark's words in it.
2. A randomised singular value decomposition of the passages' TF-IDF rows gives a latent space.
   Every pass over the rows is a Spark job that returns sums of a bounded size.
3. All benchmark items are compared with all passages by cosine in that space, in blocks.
   Items that are too common for that space, as many passages hold them, are compared by words.
4. Candidates are checked on the text: the longest common subsequence of words, weighted by
   rarity, must cover most of the item. Where it covers less, as in a paraphrase, the item's
   answer (its last words) must be there too.

The benchmark is the query set. It is held by every task, so it must have a bounded size
(``MOST_TERMS`` different words); the corpus may have any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.llm.text import join_bounded
from chronofold.sources.tables import fresh_folder

MOST_TERMS = 1 << 20
#: Candidates up to which their table is broadcast (under 100 MB, as each takes less than 100 bytes).
MOST_CANDIDATES = 1_000_000
#: Documents to drop up to which their ids are broadcast (under 50 MB).
MOST_BROADCAST = 1_000_000
MARKS = ".,;:!?\"'()[]{}«»“”„|*#$%&"


@dataclass(frozen=True)
class Retrieval:
    """Parameters of the search."""

    passage_words: int = 64
    most_common: float = 0.02  # terms in a larger share of passages tell nothing in the latent space and are left out of it
    rank: int = 96
    least_cosine: float = 0.5
    least_overlap: float = 0.75  # share of the item's weight in the common subsequence
    paraphrase_overlap: float = 0.55  # enough where the answer is found as well
    answer_words: int = 5
    seed: int = 3


def tokens(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass(frozen=True)
class Benchmark:
    """Item ids, their words as term numbers, and the number of every form of a term."""

    item_ids: list[int]
    items: list[np.ndarray]
    forms: dict[str, int]
    n_terms: int


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    """Collect the query set; items without words or id are left out, repeated rows count once."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    terms: dict[str, int] = {}
    ids, items = [], []
    for item_id, text in sorted(map(tuple, rows.toLocalIterator())):
        own = [w.strip(MARKS) or w for w in tokens(text)]
        if own:
            ids.append(item_id)
            items.append(np.array([terms.setdefault(w, len(terms)) for w in own]))
        if len(terms) > MOST_TERMS:
            raise ValueError(f"the benchmark has more than {MOST_TERMS} different words; search it in parts")
    forms = {w + mark: n for w, n in terms.items() for mark in (",", ".")} | terms
    return Benchmark(ids, items, forms, len(terms))


def _numbers(text: str | None, forms: dict[str, int]) -> np.ndarray:
    """The term number of each word, -1 for words that the benchmark lacks. Words that are not
    found as they stand are looked up without the marks around them, as items' words are."""
    own = tokens(text)
    found = np.fromiter(map(forms.get, own, repeat(-1)), np.int32, len(own))
    missed = np.nonzero(found < 0)[0]
    found[missed] = [forms.get(own[i].strip(MARKS), -1) for i in missed.tolist()]
    return found


def passage_terms(docs: DataFrame, bench: Benchmark, size: int) -> DataFrame:
    """Per document: the different benchmark terms of each passage (``terms``) and how many there are (``counts``)."""
    schema = pa.schema([("doc_id", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])
    forms, n_terms = bench.forms, bench.n_terms

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = _numbers(text, forms)
                at = np.nonzero(own >= 0)[0]
                if len(at):
                    keys = np.unique(at // size * n_terms + own[at])
                    counts = np.bincount(keys // n_terms, minlength=-(-len(own) // size))
                    rows.append((doc_id, (keys % n_terms).astype("<u4" if n_terms > 65536 else "<u2").tobytes(), counts.astype("<u2").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((), (), ()), schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(reduce, "doc_id long, terms binary, counts binary")


def _summed(rows: DataFrame, n_terms: int, shape: tuple[int, int], part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum a matrix over all passages. ``part`` gets a batch's terms and passage lengths. Tasks send
    their sums in slices of rows, which are added up by slice before the driver sees them."""
    width, step = shape[1], max(1, (1 << 17) // shape[1])
    kind = "<u4" if n_terms > 65536 else "<u2"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                own = batch.slice(at, 256)
                total += part(np.frombuffer(b"".join(own["terms"].to_pylist()), kind).astype(np.int64),
                              np.frombuffer(b"".join(own["counts"].to_pylist()), "<u2").astype(np.int64))
        for at in range(0, shape[0], step):
            if total[at:at + step].any():
                yield pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int64()), "sums": pa.array([total[at:at + step].tobytes()], pa.binary())})

    def add(key, group):
        total = sum(np.frombuffer(x) for x in group["sums"])
        return group.head(1).assign(sums=[total.tobytes()])

    out = np.zeros(shape)
    for r in rows.select("terms", "counts").mapInArrow(work, "at long, sums binary").groupBy("at").applyInPandas(
            add, "at long, sums binary").toLocalIterator():
        out[r.at:r.at + step] = np.frombuffer(bytes(r.sums)).reshape(-1, width)
    return out


def _project(terms: np.ndarray, counts: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Each passage's sum of its terms' rows in ``weighted``; passages without terms give zeros."""
    out = np.zeros((len(counts), weighted.shape[1]), weighted.dtype)
    full = counts > 0
    if len(terms):
        out[full] = np.add.reduceat(weighted[terms], np.concatenate([[0], np.cumsum(counts[full])[:-1]]), axis=0)
    return out


def _rare(terms: np.ndarray, counts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the terms that are kept, with the passages' new lengths."""
    use = kept[terms]
    passage = np.repeat(np.arange(len(counts)), counts)[use]
    return terms[use], np.bincount(passage, minlength=len(counts))


def latent_space(rows: DataFrame, bench: Benchmark, how: Retrieval) -> tuple[np.ndarray, np.ndarray]:
    """Terms' rarity weights (0: too common) and the terms' places in the latent space.

    The benchmark's items are rows of the matrix too, each as heavy as all passages of average
    weight that could hold it, so that the space has room for every item up to its rank.
    """
    n = bench.n_terms
    found = _summed(rows, n, (n + 1, 1), lambda t, c: np.append(np.bincount(t, minlength=n), len(c))[:, None].astype(float))
    frequency, passages = found[:-1, 0], found[-1, 0]
    idf = np.log((passages + 1) / (frequency + 0.5)).clip(0.1)
    kept = frequency <= max(how.most_common * passages, 5)
    weight = np.where(kept, idf, 0.0)
    rank = min(how.rank, n)
    # Items are passages ten times as heavy, taken in batches.
    distinct = [np.unique(own) for own in bench.items]
    batches = [(np.concatenate(distinct[at:at + 256]), np.array([len(x) for x in distinct[at:at + 256]])) for at in range(0, len(distinct), 256)]
    start = np.random.default_rng(how.seed).standard_normal((n, rank))

    def power(t: np.ndarray, c: np.ndarray, onto: np.ndarray) -> np.ndarray:
        """Rows' transpose times rows times ``onto``."""
        t, c = _rare(t, c, kept)
        y = _project(t, c, onto)
        order = np.argsort(t, kind="stable")
        passage = np.repeat(np.arange(len(c)), c)[order]
        out = np.zeros((n, onto.shape[1]))
        if len(t):
            at, first = np.unique(t[order], return_index=True)
            out[at] = np.add.reduceat(y[passage], first, axis=0) * weight[at, None]
        return out

    onto = weight[:, None] * start
    basis, _ = np.linalg.qr(_summed(rows, n, (n, rank), lambda t, c: power(t, c, onto)) + 100 * sum(power(t, c, onto) for t, c in batches))
    turned = weight[:, None] * basis

    def gram(t: np.ndarray, c: np.ndarray) -> np.ndarray:
        y = _project(*_rare(t, c, kept), turned)
        return y.T @ y

    sizes, turn = np.linalg.eigh(_summed(rows, n, (rank, rank), gram) + 100 * sum(gram(t, c) for t, c in batches))
    return weight, basis @ turn[:, sizes > 1e-9 * sizes.max()]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def common_items(bench: Benchmark, weight: np.ndarray, how: Retrieval) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items that have most of their words outside the latent space: their numbers, the least share
    of an item's weight that one of the passages with it has, and each term's share of each item.

    The shares are those that ``overlap`` can reach, so no passage is missed that would pass it.
    """
    common = np.array([i for i, own in enumerate(bench.items) if 2 * np.count_nonzero(weight[own]) < len(own)], np.int64)
    rarity = np.maximum(weight, 0.1)
    least = np.array([how.paraphrase_overlap / (-(-len(bench.items[i]) // how.passage_words) + 1) for i in common])
    shares = np.zeros((bench.n_terms, len(common)), np.float32)
    for at, i in enumerate(common):
        own = bench.items[i]
        np.add.at(shares[:, at], own, rarity[own] / rarity[own].sum())
    return common, least - 1e-4, shares


def candidates(rows: DataFrame, bench: Benchmark, weight: np.ndarray, space: np.ndarray, how: Retrieval) -> DataFrame:
    """``doc_id``, ``passage``, ``item`` (its number) and ``cosine`` of all pairs that are close in the latent space,
    and of those that share enough words where the item is too common for it."""
    placed = (weight[:, None] * space).astype(np.float32)
    items = _unit(np.stack([placed[np.unique(own)].sum(axis=0) for own in bench.items]))
    kept, kind = weight > 0, "<u4" if bench.n_terms > 65536 else "<u2"
    common, least, shares = common_items(bench, weight, how)
    in_common = shares.any(axis=1)
    number, shares = np.cumsum(in_common) - 1, shares[in_common]
    schema = pa.schema([("doc_id", pa.int64()), ("passage", pa.int32()), ("item", pa.int32()), ("cosine", pa.float32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                own = batch.slice(at, 256)
                lengths = [len(x) // 2 for x in own["counts"].to_pylist()]
                terms = np.frombuffer(b"".join(own["terms"].to_pylist()), kind).astype(np.int64)
                counts = np.frombuffer(b"".join(own["counts"].to_pylist()), "<u2").astype(np.int64)
                places = _unit(_project(*_rare(terms, counts, kept), placed))
                if len(common):
                    t, c = _rare(terms, counts, in_common)
                    enough = _project(number[t], c, shares) >= least
                ends = np.cumsum(lengths)
                docs = np.array(own["doc_id"].to_pylist(), dtype=object)
                for block in range(0, len(items), 4096):
                    cosine = places @ items[block:block + 4096].T
                    close = cosine >= how.least_cosine
                    here = (common >= block) & (common < block + 4096)
                    if here.any():
                        close[:, common[here] - block] |= enough[:, here]
                    row, item = np.nonzero(close)
                    if len(row):
                        doc = np.searchsorted(ends, row, side="right")
                        yield pa.RecordBatch.from_arrays([
                            pa.array(docs[doc].tolist(), pa.int64()), pa.array(row - (ends[doc] - np.array(lengths)[doc]), pa.int32()),
                            pa.array(item + block, pa.int32()), pa.array(cosine[row, item], pa.float32())], schema=schema)

    return rows.mapInArrow(search, "doc_id long, passage int, item int, cosine float")


def overlap(item: np.ndarray, text: np.ndarray, weight: np.ndarray, least: float = 0.0) -> float:
    """Share of the item's weight in its heaviest common subsequence with the text, or 0 where
    the words that both have can't reach ``least``."""
    if weight[item[np.isin(item, text)]].sum() < least * weight[item].sum():
        return 0.0
    best = np.zeros(len(text) + 1)
    for term in item:
        with_it = np.where(text == term, best[:-1] + weight[term], 0.0)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], with_it))
    return float(best[-1] / weight[item].sum())


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, how: Retrieval = Retrieval()) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``overlap`` and ``cosine``, a row per pair.

    Null and empty texts hold nothing; neither does anything where the benchmark is empty. Rows
    that share a doc_id are searched one by one and reported together.
    """
    spark = docs.sparkSession
    result = "doc_id long, item_id long, overlap double, cosine double"
    bench = read_benchmark(benchmark)
    if not bench.items:
        return spark.createDataFrame([], result)
    stored = fresh_folder(spark, "passages")
    passage_terms(docs, bench, how.passage_words).write.parquet(stored)
    rows = spark.read.parquet(stored)
    weight, space = latent_space(rows, bench, how)
    close = candidates(rows, bench, weight, space, how).groupBy("doc_id").agg(
        F.collect_list(F.struct("passage", "item", "cosine")).alias("close")).checkpoint()
    n_close = close.agg(F.sum(F.size("close"))).first()[0] or 0
    found = docs.select("doc_id", "text").join(F.broadcast(close) if n_close <= MOST_CANDIDATES else close, "doc_id")
    rarity, size = np.maximum(weight, 0.1), how.passage_words
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()), ("cosine", pa.float64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for row in batch.to_pylist():
                text = _numbers(row["text"], bench.forms)
                for c in row["close"]:
                    item = bench.items[c["item"]]
                    near = text[max(0, c["passage"] * size - len(item)):(c["passage"] + 1) * size + len(item)]
                    share = overlap(item, near, rarity, how.paraphrase_overlap)
                    answer = item[-how.answer_words:]
                    if share >= how.least_overlap or (share >= how.paraphrase_overlap and overlap(answer, near, rarity) > 0.99):
                        hits.append({"doc_id": row["doc_id"], "item_id": bench.item_ids[c["item"]], "overlap": share, "cosine": c["cosine"]})
            yield pa.RecordBatch.from_pylist(hits, schema)

    return found.select("doc_id", "text", "close").mapInArrow(verify, result).groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"))


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Texts stay where they are unless very many are dropped."""
    found = find_benchmark_text(docs, benchmark).select("doc_id").distinct().checkpoint()
    return join_bounded(docs, found, ["doc_id"], "left_anti", MOST_BROADCAST).select(*docs.columns)
