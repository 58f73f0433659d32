"""Log-probabilities of texts from a bigram model whose counts lie in Bloom filters.

A pair of words that occurs c times goes into a filter once for every threshold (1, 2, 4, 5,
8, 11, ...) that c reaches, together with the threshold's level. Probing level after level
until one is missing gives the count back, rounded down, in about two bytes a pair.

The filter grows with the corpus, so no worker could hold it whole. It is dealt into shards
by hash, each with the exact counts of its words. To score texts, a task looks at a chunk of
documents, asks every shard once for the chunk's different words and pairs, and adds up the
answers. Token sequences wait in files meanwhile; only hashes and counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chronofold.llm import files
from chronofold.sources.tables import fresh_folder

#: Tokens of a chunk, to bound a task's memory; a longer text is a chunk of its own.
CHUNK_TOKENS = 4_000_000
#: Text per shard, in bytes.
SHARD_TEXT = 48 << 20
#: Counts that have a level of their own; a filter can tell counts up to 2**40.
THRESHOLDS = np.unique([int(2 ** (i / 2)) for i in range(81)])
BITS_PER_ENTRY = 12
PROBES = 8

MODEL = "shard int, words binary, counts binary, filter binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bits(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The filter bits of entries, one array per probe."""
    h = _mixed(keys.astype(np.uint64) + np.uint64(level << 32))
    at, step = h >> np.uint64(32), (h & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    for _ in range(PROBES):
        yield at % np.uint64(size)
        at = at + step


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter that holds each key's count, as packed bits."""
    levels = np.searchsorted(THRESHOLDS, counts, side="right")
    size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
    bits = np.zeros(size + -size % 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _bits(keys[levels >= level], level, len(bits)):
            bits[at] = True
    return np.packbits(bits)


def probe_filter(filter_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's level in the filter: the number of thresholds that its count reaches, 0 if it is missing."""
    levels, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, len(THRESHOLDS) + 1):
        held = np.ones(len(left), bool)
        for at in _bits(keys[left], level, len(filter_) * 8):
            held &= (filter_[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        left = left[held]
        levels[left] = level
        if not len(left):
            break
    return levels


def _chunks(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[list[list], np.ndarray, np.ndarray]]:
    """Chunks of documents: their columns ``names``, the hashes of all tokens, and where each document begins.

    A token is a word with A-Z in lower case; the empty word ends each document.
    """
    digest = xxhash.xxh3_64_intdigest
    rows, hashes, starts, total = [], [], [], 0
    for batch in batches:
        for *row, text in zip(*[batch[n].to_pylist() for n in names], batch["text"]):
            found = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            found.append(b"")
            rows.append(row)
            starts.append(total)
            hashes.append(np.fromiter(map(digest, found), np.uint64, len(found)))
            total += len(found)
            if total >= CHUNK_TOKENS:
                yield rows, np.concatenate(hashes), np.array(starts)
                rows, hashes, starts, total = [], [], [], 0
    if rows:
        yield rows, np.concatenate(hashes), np.array(starts)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before. A chunk ends with an end, which also comes before its first word."""
    return _mixed(np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers as compressed steps, byte by byte, since steps are short."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).reshape(-1), dtype=kind)


def _dealt(keys: np.ndarray, shards: int, short: bool = False) -> list[np.ndarray]:
    """Sorted hashes parted into equal ranges, one for each shard.

    With ``short``, 32 bits of each hash from the range's start on: these tell the keys of one
    shard apart more surely than the filter does.
    """
    edges = [s * (1 << 64) // shards for s in range(shards)]
    cuts = [*np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
    parts = [keys[a:b] for a, b in zip(cuts, cuts[1:])]
    spare = np.uint64(max(0, ((1 << 64) // shards).bit_length() - 32))
    return [((k - np.uint64(e)) >> spare).astype(np.uint32) for k, e in zip(parts, edges)] if short else parts


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _all_keys(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(c, kind) for c in column.to_pylist()])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, at = np.unique(keys, return_inverse=True)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Counts of a corpus in shards, with the numbers of its tokens and of its different words."""

    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_words: int


def train(docs: DataFrame) -> Model:
    """Count the words and pairs of words of all ``docs``; null and empty texts have an end only."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_TEXT))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _chunks(batches, []):
            words, n = np.unique(tokens, return_counts=True)
            pairs, m = np.unique(_pairs(tokens), return_counts=True)
            rows, a, b = [], 0, 0
            for s, (w, p) in enumerate(zip(_dealt(words, shards), _dealt(pairs, shards, short=True))):
                rows.append({"shard": s, "words": _packed(w), "n": n[a:a + len(w)].astype(np.int32).tobytes(),
                             "pairs": _packed(p), "m": m[b:b + len(p)].astype(np.int32).tobytes()})
                a, b = a + len(w), b + len(p)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int32()), *[(c, pa.binary()) for c in ("words", "n", "pairs", "m")]]))

    def build(part: pa.Table) -> pa.Table:
        words, counts = _summed(_all_keys(part["words"], np.uint64), _joined(part["n"], np.int32))
        pairs, of_pairs = _summed(_all_keys(part["pairs"], np.uint32), _joined(part["m"], np.int32))
        return pa.table({"shard": pa.array([part["shard"][0].as_py()], pa.int32()), "words": [words.tobytes()], "counts": [counts.tobytes()],
                         "filter": [build_filter(pairs, of_pairs).tobytes()], "n_tokens": [int(counts.sum())], "n_words": [len(words)]})

    counted = docs.select("text").mapInArrow(count, "shard int, words binary, n binary, pairs binary, m binary")
    built = counted.groupBy("shard").applyInArrow(build, MODEL + ", n_tokens long, n_words long").checkpoint()
    n_tokens, n_words = built.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return Model(built.drop("n_tokens", "n_words"), shards, n_tokens or 0, n_words or 0)


def score(docs: DataFrame, model: Model, weight: float = 3.0, growth: float = 0.85) -> DataFrame:
    """Each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the model has seen), ``base_score``
    and ``score``, log10 probabilities of the text by single words and by pairs.

    A word's probability after another is its share among the words that follow the other in
    the corpus, mixed with its probability alone. The latter counts as ``weight`` * n ** ``growth``
    sightings where the other word has n, about as many as different words follow it. Null and empty texts consist of their end; repeated rows stay rows of their own;
    other columns are ignored. A model of no texts gives every token the probability 1.
    """
    shards, all_tokens, all_words = model.n_shards, model.n_tokens, model.n_words
    folder, id_type = fresh_folder(docs.sparkSession, "tokens"), docs.schema["doc_id"].dataType
    arrow_id = to_arrow_type(id_type)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, starts in _chunks(batches, ["doc_id"]):
            words, word_at = np.unique(tokens, return_inverse=True)
            pairs, pair_at = np.unique(_pairs(tokens), return_inverse=True)
            ends = pa.array([*starts, len(tokens)], pa.int64())
            table = pa.table({"doc_id": pa.array([r[0] for r in rows], arrow_id)} | {
                name: pa.LargeListArray.from_arrays(ends, pa.array(at.astype(np.int32))) for name, at in (("words", word_at), ("pairs", pair_at))})
            path, out = files.create(folder, ".arrow")
            with out, pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            dealt = zip(_dealt(words, shards), _dealt(pairs, shards, short=True))
            yield pa.RecordBatch.from_pylist([{"shard": s, "path": path, "words": _packed(w), "pairs": _packed(p)} for s, (w, p) in enumerate(dealt)],
                                             pa.schema([("shard", pa.int32()), ("path", pa.string()), ("words", pa.binary()), ("pairs", pa.binary())]))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        words = counts = np.zeros(0, np.int64)
        filter_ = build_filter(words, words)
        if len(held):
            words, counts, filter_ = (np.frombuffer(held[c][0].as_py(), t) for c, t in (("words", np.uint64), ("counts", np.int64), ("filter", np.uint8)))
        of_words, of_pairs = [], []
        for wanted, pairs in zip(asked["words"], asked["pairs"]):
            wanted = _unpacked(wanted.as_py(), np.uint64)
            n = np.zeros(len(wanted), np.int64)
            if len(words):
                at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
                n = np.where(words[at] == wanted, counts[at], 0)
            of_words.append(n.tobytes())
            of_pairs.append(probe_filter(filter_, _unpacked(pairs.as_py(), np.uint32)).tobytes())
        return pa.table({"path": asked["path"], "shard": asked["shard"], "counts": pa.array(of_words, pa.binary()), "levels": pa.array(of_pairs, pa.binary())})

    def add_up(answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        with pa.ipc.open_file(files.open_random(answers["path"][0].as_py())) as reader:
            table = reader.read_all().combine_chunks()
        words, pairs = (table[c].chunk(0) for c in ("words", "pairs"))
        starts = words.offsets.to_numpy()[:-1]
        n = _joined(answers["counts"], np.int64)[words.values.to_numpy()]
        sightings = np.concatenate([[0], THRESHOLDS])[_joined(answers["levels"], np.uint8)][pairs.values.to_numpy()]
        alone = (n + 0.5) / (all_tokens + 0.5 * (all_words + 1))
        before = np.roll(n, 1)
        new = weight * np.maximum(before, 1) ** growth
        after = (sightings + new * alone) / (before + new)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(words.offsets.to_numpy()), "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
                         "base_score": np.add.reduceat(np.log10(alone), starts), "score": np.add.reduceat(np.log10(after), starts)})

    # A checkpoint, since a task that ran again would name other files.
    asked = docs.select("doc_id", "text").mapInArrow(ask, "shard int, path string, words binary, pairs binary").checkpoint()
    answered = asked.groupBy("shard").cogroup(model.shards.groupBy("shard")).applyInArrow(answer, "path string, shard int, counts binary, levels binary")
    return answered.groupBy("path").applyInArrow(
        add_up, f"doc_id {id_type.simpleString()}, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four fifths of them.

    ``held_out`` marks the fifth, by a checksum of doc_id, that the model hasn't seen; rows
    without a doc_id belong to the four fifths. ``train_tokens`` is the size of what it has seen.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
