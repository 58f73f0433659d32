"""Drop lines that many documents share, also where numbers, names or dates in them differ.

Lines go down a tree of fixed depth: first by their number of words, then by their leading
words, with words that hold digits made alike. In each leaf, the words of a line are ordered
by how many documents have them at the same place. Any beginning of that order that covers
most of the line may be its template; the rarer words are variable fields. Which beginning
it is depends on the documents' shares, so a template is found in any number of documents,
also where every value of its fields is common. Lines of a template found in enough documents
are dropped from all of them.

Short lines recur by chance, so they must be in a larger share of all documents; they are
compared whole, with words that hold digits made alike. Long lines never do, so two documents
are enough, unless these two are copies of each other.

Only hashes of lines are counted. Equal lines are folded into one row with their number of
documents before templates are looked for, so a line in a third of all documents costs no
more than a rare one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofold.llm.text import join_bounded

#: Leaves, templates' lines or changed documents up to which their table is broadcast.
MOST_BROADCAST = 500_000


@dataclass(frozen=True)
class TemplateRules:
    """When lines count as one recurring template."""

    least_documents: int = 3
    least_words: int = 5  # shorter lines recur by chance and need a share of all documents
    short_share: float = 0.001
    long_words: int = 20  # lines from this length on recur from two documents on
    copied_share: float = 0.5  # of the smaller document's words; two documents that share more are copies
    leading_words: int = 3  # depth of the tree below the number of words
    least_fixed: float = 0.6  # share of a template's words that are no variable fields
    least_share: float = 0.5  # of the leaf's documents with a template's rarest fixed word, those it must account for
    least_beyond: int = 2  # fixed words after the leading ones, which the whole leaf has anyway


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _plain(line: Column) -> Column:
    """The line with words that hold digits made alike."""
    return F.regexp_replace(line, r"[^ ]*\d[^ ]*", "<*>")


def _n_words(text: Column) -> Column:
    """Words are told apart by blanks."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _place(line: Column, rules: TemplateRules) -> Column:
    """A line's ``leaf`` in the tree, null for short lines, and the hash ``line`` by which it is
    counted, null for short lines without letters and digits, such as blank ones."""
    n, plain = _n_words(line), _plain(line)
    short = F.when(plain.rlike(r"\p{L}"), F.xxhash64(plain)).when(line.rlike(r"\p{N}"), F.xxhash64(line))
    return F.struct(
        F.when(n >= rules.least_words, F.xxhash64(n, _plain(F.substring_index(line, " ", rules.leading_words)))).alias("leaf"),
        F.when(n >= rules.least_words, F.xxhash64(line)).otherwise(short).alias("line"), n.alias("n_words"))


def _templates(rules: TemplateRules) -> Column:
    """The templates that a line may belong to, from its ``words`` and the documents ``_with`` each:
    for every such number, the words that at least as many documents have. ``whole`` marks the one
    with all words that are not rare."""
    words, n = F.col("words"), F.col("n")
    levels = F.array_distinct(F.transform(words, lambda w: w["_with"]))

    def at(level: Column) -> Column:
        fixed = F.filter(words, lambda w: w["_with"] >= level)
        return F.struct(level.alias("level"), (level == F.array_min(levels)).alias("whole"),
                        F.size(F.filter(fixed, lambda w: w["place"] >= rules.leading_words)).alias("beyond"),
                        F.transform(fixed, lambda w: F.struct(w["place"], w["word"])).alias("fixed"))

    return F.filter(F.transform(levels, at), lambda t: F.size(t["fixed"]) >= rules.least_fixed * n)


def _shared_by_two(per_line: DataFrame, rules: TemplateRules) -> DataFrame:
    """The long lines that exactly two documents have which are no copies of each other."""
    pairs = per_line.where("documents = 2").groupBy("at.row_id", "other").agg(
        F.sum("n_words").alias("_shared"), F.min("size").alias("_smaller"),
        F.collect_list(F.when((F.col("n_words") >= rules.long_words) & F.col("leaf").isNotNull(), F.col("line"))).alias("_long"))
    return pairs.where(F.col("_shared") <= rules.copied_share * F.col("_smaller")).select(F.explode("_long").alias("line"))


def recurring_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> tuple[DataFrame, DataFrame]:
    """The lines of all documents (``row_id``, ``line_no``, ``leaf``, ``line``, as hashes) and
    the ``line`` hashes that recur. ``docs`` needs ``row_id`` and ``text``."""
    sized = docs.select("row_id", "text", _n_words(F.replace(F.col("text"), F.lit("\n"), F.lit(" "))).alias("size"))
    lines = sized.select("row_id", "size", F.posexplode(F.transform(
        _lines(F.col("text")), lambda x: _place(x, rules))).alias("line_no", "_at")).select(
        "row_id", "size", "line_no", "_at.*").where("line is not null").checkpoint()
    # Documents per line: repeats inside one document count once.
    once = lines.groupBy("row_id", "leaf", "line").agg(*[F.min(c).alias(c) for c in ("line_no", "n_words", "size")])
    every = once.groupBy("leaf", "line").agg(
        F.count("*").alias("documents"), F.min(F.struct("row_id", "line_no")).alias("at"), F.max("row_id").alias("other"),
        F.min("n_words").alias("n_words"), F.min("size").alias("size")).where("documents > 1 or leaf is not null").checkpoint()
    least_short = max(rules.least_documents, rules.short_share * docs.count())
    whole = every.where(F.col("leaf").isNull() & (F.col("documents") >= least_short)).select("line").union(_shared_by_two(every, rules))
    per_line = every.where("leaf is not null").select("leaf", "line", "documents", "at")
    per_leaf = per_line.groupBy("leaf").agg(F.sum("documents").alias("_n"), F.count("*").alias("_kinds"))
    shared = per_line.join(per_leaf.where(F.col("_n") >= rules.least_documents), "leaf").checkpoint()
    # A leaf of one kind of line is its own template. For the others, one text of each line is fetched.
    single = shared.where("_kinds = 1").select("line")
    wanted = shared.where("_kinds > 1").groupBy("at.row_id").agg(
        F.collect_list(F.struct("at.line_no", "leaf", "line", "documents")).alias("_wanted")).checkpoint()
    texts = join_bounded(docs.select("row_id", "text"), wanted, ["row_id"], "inner", MOST_BROADCAST).withColumn(
        "_all", _lines(F.col("text"))).select("_all", F.explode("_wanted").alias("w")).select(
        "w.leaf", "w.line", "w.documents", F.split(_plain(F.get("_all", F.col("w.line_no"))), " ").alias("words"))
    words = texts.select("leaf", "line", "documents", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    known = words.withColumn("_with", F.sum("documents").over(Window.partitionBy("leaf", "place", "word")))
    per_text = known.where(F.col("_with") >= rules.least_documents).groupBy("leaf", "line", "documents", "n").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "_with"))).alias("words"))
    template = per_text.select("leaf", "line", "documents", F.explode(_templates(rules)).alias("t")).select(
        "line", "documents", "t.level", "t.whole", "t.beyond", F.xxhash64("leaf", "t.fixed").alias("template"))
    # Rare words are fields in any case; common ones are where the rest of the line accounts for its words' documents.
    recurring = template.groupBy("template").agg(
        (F.sum(F.when(F.col("whole"), F.col("documents"))) >= rules.least_documents).alias("_rare_fields"),
        ((F.sum("documents") >= F.greatest(F.lit(rules.least_documents), rules.least_share * F.max("level")))
         & (F.max("beyond") >= rules.least_beyond)).alias("_any_fields")).where("_rare_fields or _any_fields")
    likely = template.join(recurring, "template").where("_any_fields or whole").select("line", "template").distinct().checkpoint()
    # The lines' documents may be the same ones, so each template's different documents are counted in the end.
    spread = join_bounded(lines.select("row_id", "line"), likely, ["line"], "inner", MOST_BROADCAST).groupBy("template").agg(
        F.countDistinct("row_id").alias("_n")).where(F.col("_n") >= rules.least_documents)
    found = likely.join(spread, "template", "left_semi")
    return lines, whole.union(single).union(found.select("line")).distinct().checkpoint()


def drop_recurring_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    Every row counts as a document of its own, also where doc_ids repeat; the rows are told
    apart by doc_id and text, so exact copies under one doc_id count once. Null texts stay null.
    """
    rows = docs.drop("n_lines", "n_dropped").withColumn("row_id", F.xxhash64("doc_id", "text"))
    lines, recurring = recurring_lines(rows.select("row_id", "text"), rules)
    dropped = join_bounded(lines.select("row_id", "line_no", "line"), recurring, ["line"], "inner", MOST_BROADCAST).groupBy(
        "row_id").agg(F.collect_set("line_no").alias("_dropped")).checkpoint()
    out = join_bounded(rows, dropped, ["row_id"], "left", MOST_BROADCAST)
    every = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_dropped"))
    out = out.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long")).withColumn(
        "n_dropped", F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_all"), i)), "\n"))
    return out.withColumn("_all", F.when(F.col("_dropped").isNotNull(), every)).withColumn("text", text).drop("row_id", "_dropped", "_all")


def documents_without_recurring_lines(docs: DataFrame) -> DataFrame:
    """Every document's text without the lines that other documents share."""
    return drop_recurring_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", "text")
