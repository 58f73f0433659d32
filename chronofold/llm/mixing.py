"""Mix sources to target weights with a low-discrepancy schedule of equal-word blocks.

Each source's documents are shuffled and laid end to end as one stream of words, which is
cut into blocks of equal length. A schedule has one slot for each block of the mix. Slot
``i`` is the point ``frac(i * golden ratio)`` on the line [0, 1), which the sources divide
by their targets, so any stretch of the schedule holds the sources in proportion. The slots
of a source, ranked, take its blocks in turn and start again when the stream ends.

Running totals are taken in two steps (over buckets, then inside each bucket), so that a
source with most of the rows is spread over many tasks. Documents' texts never move: the
schedule works on their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofold.llm.text import n_words, words

GOLDEN = 0.6180339887498949
#: Sources in code point order get these weights in turn.
WEIGHT_CYCLE = (1, 2, 3)
#: Hash buckets of a source's documents, and slots in a chunk of the schedule.
BUCKETS, CHUNK = 4096, 65536
#: Equal parts of [0, 1) by which slots find their source.
BINS = 4096
#: Files of one write sort by name up to this number.
MOST_STRETCHES = 100_000


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE, most_repeats: int = 3) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has a row per source with ``source_size``. Sources share the sum of all sizes
    by weight; a target stops at ``most_repeats`` times its source's size, and what is left
    over goes to the others by weight. Solved at once: with sources ordered by limit over
    weight, those that reach their limit come first. One task ranks one row per source.
    """
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in cycle]),
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle) + 1).cast("int")))
    ranked = ranked.withColumn("_limit", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_on = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = ((F.sum("source_size").over(everything) - before) / weight_on).alias("_level")
    ranked = ranked.select("*", level)
    open_level = F.min(F.when(F.col("_limit") > F.col("_level") * F.col("weight"),
                              F.struct(F.col("_limit") / F.col("weight"), F.col("_level").alias("l")))).over(everything)
    target = F.least("_limit", F.coalesce(open_level["l"] * F.col("weight"), F.col("_limit")))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def _running_start(df: DataFrame, bucket: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over a source's rows before each row, by bucket and then by order."""
    own = Window.partitionBy("source_no", bucket).orderBy(*order)
    sums = df.groupBy("source_no", bucket).agg(F.sum(value).alias("_sum"))
    base = sums.select("source_no", bucket, (F.sum("_sum").over(
        Window.partitionBy("source_no").orderBy(bucket)) - F.col("_sum")).alias("_base"))
    inside = df.withColumn("_inside", F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
    return inside.join(base, ["source_no", bucket]).withColumn(name, F.col("_base") + F.col("_inside")).drop(
        "_base", "_inside")


def with_row_key(docs: DataFrame, text_hash: Column) -> DataFrame:
    """Add ``row_key`` and ``copy``, which tell rows apart even where rows repeat."""
    out = docs.withColumn("row_key", F.xxhash64(F.col("doc_id"), F.col("source"), text_hash))
    return out.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("doc_id")))


def mix_documents(docs: DataFrame, block_words: int = 1024, seed: int = 7, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, text).

    Returns two tables. The first has every input row's ``row_key``, ``copy``, ``doc_id``,
    ``size`` (words), ``source``, ``source_size`` and ``target``. The second has the pieces
    the mix is made of, a row for each document in each slot: ``slot``, ``row_key``,
    ``copy``, ``pass_no`` (0 the first time through the source), ``first_word`` and
    ``words``. A source gives its target, rounded down, to the word. Null and empty texts
    have no words and are never taken; a null source is a source; an empty table gives
    empty tables. The same rows and seed give the same mix, in whatever order they come.
    """
    sized = with_row_key(docs.select("doc_id", "source", F.xxhash64(text).alias("_h"),
                                     n_words(F.col(text)).alias("size")), F.col("_h")).drop("_h").checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    edge = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(whole)
    block = F.lit(block_words)
    size, goal = F.col("source_size"), F.floor(F.col("target") + F.lit(1e-6))
    blocks = F.ceil(size / block)
    sources = (sources.withColumn("source_no", F.row_number().over(edge))
               .withColumn("hi", F.sum(share).over(edge)).withColumn("lo", F.col("hi") - share)
               .withColumn("goal", goal).withColumn("blocks", blocks)
               .withColumn("slots", F.when(size > 0, F.floor(goal / size) * blocks + F.ceil((goal % size) / block))
                           .otherwise(0)).checkpoint())
    placed = sized.join(sources.select("source", "source_no", "source_size", "target"),
                        sized["source"].eqNullSafe(sources["source"]), "left").drop(sources["source"])

    # Documents in shuffled order, cut at the blocks' edges.
    shuffled = placed.where("size > 0").select(
        "row_key", "copy", "source_no", "size", F.xxhash64("row_key", "copy", F.lit(seed)).alias("_order"))
    laid = _running_start(shuffled.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS))), "_bucket",
                          [F.col("_order"), F.col("row_key"), F.col("copy")], "size", "start")
    pieces = laid.select("*", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))

    # The schedule: each slot's source, and its rank among the slots of that source.
    n_slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    point = F.pmod(F.col("slot") * F.lit(GOLDEN), F.lit(1.0))
    spans = sources.where("slots > 0").select(
        "source_no", "lo", "hi", F.explode(F.sequence(F.floor(F.col("lo") * BINS), F.floor(F.col("hi") * BINS))).alias("bin"))
    slots = docs.sparkSession.range(int(n_slots)).withColumnRenamed("id", "slot").select(
        "slot", point.alias("point"), F.floor(point * BINS).alias("bin"), F.lit(1).cast("long").alias("one"))
    slots = slots.join(spans, "bin").where("point >= lo and point < hi").select(
        "source_no", "slot", "one", F.floor(F.col("slot") / CHUNK).alias("_chunk"))
    slots = _running_start(slots, "_chunk", [F.col("slot")], "one", "rank").select("source_no", "slot", "rank")
    # A source may be a few slots short of its target; those follow at the schedule's end.
    counted = sources.join(slots.groupBy("source_no").agg(F.count("*").alias("_n")), "source_no", "left")
    missing = counted.withColumn("_n", F.coalesce("_n", F.lit(0))).where("_n < slots").select(
        "source_no", F.explode(F.sequence(F.col("_n"), F.col("slots") - 1)).alias("rank"))
    missing = missing.select("source_no", (F.col("rank") + F.lit(int(n_slots))).alias("slot"), "rank")
    turns = slots.unionByName(missing).join(
        sources.select("source_no", "source_size", "goal", "blocks", "slots"), "source_no").where(
        "rank < slots").select("source_no", "slot", F.floor(F.col("rank") / F.col("blocks")).alias("pass_no"),
                               (F.col("rank") % F.col("blocks")).alias("block"), "source_size", "goal")

    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block,
                   F.col("goal") - F.col("pass_no") * F.col("source_size"))
    taken = pieces.join(turns, ["source_no", "block"]).select(
        "slot", "row_key", "copy", "pass_no", (first - F.col("start")).alias("first_word"),
        (last - first).alias("words")).where("words > 0")
    return placed.drop("source_no"), taken


def mixed_sizes(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """Each document's size, its source's size and target, the words the mix takes of it and, in
    rising order, the ``slots`` of the schedule that they fill."""
    placed, pieces = mix_documents(docs, block_words)
    taken = pieces.groupBy("row_key", "copy").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_set("slot")).alias("slots"))
    return placed.join(taken, ["row_key", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def mixed_texts(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a document appears once for each pass
    over its source that takes it. Where a pass ends inside a document, the text has the words
    taken, joined by blanks; ``n_chars``, if there, is counted anew.

    Rows come in the order of the schedule, a document at the first slot that it fills in a
    pass, so every stretch of the table, and of the files it is written to, holds the sources
    near their shares. ``spark.sql.shuffle.partitions`` sets how many stretches there are.
    """
    _, pieces = mix_documents(docs, block_words)
    turns = pieces.groupBy("row_key", "copy", "pass_no").agg(
        F.min("slot").alias("_slot"), F.min("first_word").alias("_from"), F.sum("words").alias("_words")).checkpoint()
    n_slots = (turns.agg(F.max("_slot")).first()[0] or 0) + 1
    rows = with_row_key(docs, F.xxhash64("text")).withColumnRenamed("copy", "_copy")
    # Not an equality, so that the texts, dealt out by row_key already, are not shuffled again.
    same_copy = (F.col("copy") <= F.col("_copy")) & (F.col("copy") >= F.col("_copy"))
    out = rows.join(turns.withColumnRenamed("row_key", "_key"), (F.col("row_key") == F.col("_key")) & same_copy)
    text = F.when(F.col("_words") == n_words(F.col("text")), F.col("text")).otherwise(
        F.array_join(F.slice(words(F.col("text")), (F.col("_from") + 1).cast("int"), F.col("_words").cast("int")), " "))
    out = out.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    stretches = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_STRETCHES, n_slots)
    # Slots are equally long, so equal ranges of them need no sample of the texts.
    out = out.repartitionById(stretches, F.floor(F.col("_slot") * stretches / n_slots).cast("int"))
    return out.sortWithinPartitions("_slot", "row_key", "_copy").select(*docs.columns)
