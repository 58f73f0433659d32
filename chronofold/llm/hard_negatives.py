"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every anchor is compared with every row, in blocks. Inside a block the anchors hang on a
minimum spanning tree that starts at the zero vector. A row's score at an anchor differs from
its score at the anchor's parent by at most the edge's length times the row's norm, so only
rows whose bounds reach into the anchor's window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Memory for a part's rows and, in the worst case, four times that for scores at open tree nodes.
PART_BYTES = 32 << 20
#: Anchors that share a spanning tree.
TREE_ANCHORS = 256
#: Parts to aim for while they hold over ``SMALL_PART`` rows, to keep all cores busy.
LEAST_PARTS = 16
SMALL_PART = 1024


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Minimum spanning tree from the zero vector (-1): point, parent and edge length, parents first."""
    edge = np.linalg.norm(points, axis=1)
    parent, open_ = np.full(len(points), -1), np.ones(len(points), bool)
    tree = []
    for _ in range(len(points)):
        at = int(np.argmin(np.where(open_, edge, np.inf)))
        tree.append((at, int(parent[at]), float(edge[at])))
        open_[at] = False
        away = np.linalg.norm(points - points[at], axis=1)
        nearer = away < edge
        edge, parent = np.where(nearer, away, edge), np.where(nearer, at, parent)
    return tree


def scores_in_windows(anchors: np.ndarray, rows: np.ndarray,
                      window: Callable[[int, np.ndarray], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and exact scores of all rows that can score inside its window.

    ``window`` takes an anchor's place and the rows' least possible scores, and returns the lowest
    and highest score of interest.
    """
    norms = np.linalg.norm(rows.astype(np.float64), axis=1)
    tree = spanning_tree(anchors.astype(np.float64))
    waiting = np.bincount([p + 1 for _, p, _ in tree], minlength=len(tree) + 1)
    known = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
    for at, parent, edge in tree:
        score, slack = known[parent]
        slack = slack + edge * norms * (1 + 1e-9)
        low, high = window(at, score - slack)
        near = np.nonzero((score + slack >= low) & (score - slack <= high))[0]
        exact = rows[near] @ anchors[at]
        waiting[parent + 1] -= 1
        if not waiting[parent + 1]:
            del known[parent]
        if waiting[at + 1]:
            score, slack = score.copy(), slack
            score[near], slack[near] = exact, 0
            known[at] = score, slack
        yield at, near, exact


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        among = np.nonzero(scores >= least)[0]
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:most]


def _same_label(most: int):
    """Finds each anchor's best rows of its own label."""
    def search(anchors: dict, rows: dict) -> Iterator[dict]:
        for label in np.unique(anchors["label"]):
            mine, peers = np.nonzero(anchors["label"] == label)[0], np.nonzero(rows["label"] == label)[0]

            def window(at: int, least: np.ndarray) -> tuple[float, float]:  # one more: the anchor itself may be among them
                return (np.partition(least, -most - 1)[-most - 1] if len(least) > most else -np.inf), np.inf

            for at, near, scores in scores_in_windows(anchors["vector"][mine], rows["vector"][peers], window):
                anchor, ids = anchors["vec_id"][mine[at]], rows["vec_id"][peers[near]]
                ids, scores = ids[ids != anchor], scores[ids != anchor]
                for k in _best(ids, scores, most):
                    yield {"anchor_id": anchor, "positive_id": ids[k], "positive_score": scores[k]}

    return search, "anchor_id long, positive_id long, positive_score long"


def _in_window(most: int, low: int, high: int):
    """Finds, for each positive, the best rows of other labels whose score is ``low`` to ``high`` percent of the positive's."""
    def search(anchors: dict, rows: dict) -> Iterator[dict]:
        found = anchors["positives"]

        def window(at: int, _: np.ndarray) -> tuple[float, float]:
            wanted = [p["positive_score"] for p in found[at] if p["positive_score"] >= 0]
            return (low * min(wanted) / 100 - 1, high * max(wanted) / 100 + 1) if wanted else (np.inf, -np.inf)

        for at, near, scores in scores_in_windows(anchors["vector"], rows["vector"], window):
            other = rows["label"][near] != anchors["label"][at]
            ids, scores = rows["vec_id"][near[other]], scores[other]
            for p in found[at]:
                fits = np.nonzero((low * p["positive_score"] <= 100 * scores) & (100 * scores <= high * p["positive_score"]))[0]
                for k in fits[_best(ids[fits], scores[fits], most)]:
                    yield {"anchor_id": anchors["vec_id"][at], **p, "negative_id": ids[k], "negative_score": scores[k]}

    return search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _columns(table: pa.Table, dims: int, kind: type) -> dict:
    """A table's columns as arrays, its vectors as a matrix filled up with zeros."""
    vectors = table["vector"].combine_chunks()
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))
    matrix = np.zeros((len(table), dims), kind)
    lengths = np.diff(ends, prepend=0)
    matrix[np.repeat(np.arange(len(table)), lengths), np.arange(len(flat)) - np.repeat(ends - lengths, lengths)] = flat
    out = {"vec_id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "vector": matrix}
    return out | ({"positives": table["positives"].to_pylist()} if "positives" in table.column_names else {})


def _search_parts(anchors: DataFrame, rows: DataFrame, parts: int, dims: int, kind: type, job: tuple) -> DataFrame:
    """Run a search of all anchors over each part of the rows; a task holds one part and one tree of anchors."""
    search, schema = job
    extra = [c for c in anchors.columns if c not in rows.columns]
    side = rows.select("*", *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra],
                       F.lit(0).alias("side"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    asked = anchors.select("*", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = side.unionByName(asked).repartition(parts, "part").sortWithinPartitions("part", "side", "label", "vec_id")
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, part, rows_here = [], [], None, None

        def answer() -> Iterator[pa.RecordBatch]:
            nonlocal rows_here
            if not waiting or not held:
                return
            if rows_here is None:
                rows_here = _columns(pa.Table.from_batches(held), dims, kind)
            found = list(search(_columns(pa.Table.from_batches(waiting), dims, kind), rows_here))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([int(f[n]) for f in found], pa.int64()) for n in names], names)

        for batch in batches:
            keys = batch["part"].to_numpy() * 2 + batch["side"].to_numpy()
            cuts = [0, *(np.nonzero(np.diff(keys))[0] + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] // 2 != part:
                    yield from answer()
                    held, waiting, part, rows_here = [], [], keys[a] // 2, None
                if keys[a] % 2 == 0:
                    held.append(batch.slice(a, b - a))
                    continue
                for at in range(a, b, TREE_ANCHORS):
                    waiting.append(batch.slice(at, min(TREE_ANCHORS, b - at)))
                    if sum(map(len, waiting)) >= TREE_ANCHORS:
                        yield from answer()
                        waiting = []
        yield from answer()

    return dealt.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in the window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which rows are
    anchors. Components are scaled and rounded down, and a score is the inner product of these
    whole numbers, which must fit 64 bits. Ties go to the smaller vec_id. A negative's score is
    ``low`` to ``high`` percent of the positive's; an anchor without such rows has no result.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Of
    rows that share a vec_id one is used, that with the greatest label and vector. Short vectors
    count as filled up with zeros. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    sound = vectors.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = sound.select("vec_id", F.col("label").cast("long").alias("label"),
                         F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"), is_anchor.alias("asks"))
    single = whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*").checkpoint()
    n, dims, top = single.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)),
                              F.coalesce(F.max(F.array_max(F.transform("vector", F.abs))), F.lit(0))).first()
    kind = np.float64 if dims * top * top < 1 << 53 else np.int64
    parts = max(1, -(-n * dims * 8 // PART_BYTES), min(LEAST_PARTS, n // SMALL_PART))
    rows, anchors = single.drop("asks"), single.where("asks").drop("asks")

    def first(df: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = first(_search_parts(anchors, rows, parts, dims, kind, _same_label(positives)),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    asked = anchors.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id").checkpoint()
    found = _search_parts(asked, rows, parts, dims, kind, _in_window(negatives, low, high))
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
