"""Line-first quality rules: drop bad lines, then drop documents that lose too much.

Every line is judged on its own: by its punctuation, by whether it looks like a menu,
and by boilerplate phrases. What remains is the cleaned text. A document is kept when
enough of its words remain. All of it is built-in expressions over one row at a time, so
no document is shuffled and a source of any size is spread as the files are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofold.llm.text import WORD, n_words, words

#: Phrases of notices that sites repeat on every page.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "cookie policy", "uses cookies", "accept cookies",
    "terms of use", "terms of service", "terms and conditions", "enable javascript", "sign up for",
    "subscribe to our", "log in to", "click here", "skip to content", "share this", "read more",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules. Shares are of the line's words or the document's."""

    noisy_share: float = 0.25  # words that end in a run of marks, such as "word###" or "WORD!!"
    separator_share: float = 0.2  # stand-alone separators, as between menu entries
    notice_words: int = 25  # longer lines are prose, even where they mention a notice or a link
    notice_share: float = 0.4  # share of a line's characters in notice phrases; with less, the line only mentions them
    least_kept_share: float = 0.6  # words that must remain for the document to be kept


def _fails(line: Column, rules: LineRules) -> Column:
    """The rules as short-circuiting alternatives, the costlier ones behind a length check."""
    n = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1  # words, by blanks
    noisy = F.regexp_count(line, F.lit(r"[#*$%&<>!?|=_~^+]{2,}+(?=[.,;:]?(?:\s|$))"))
    separators = n - 1 - F.length(F.regexp_replace(line, r"(?: [|>»·•/](?= |$))|[^ ]++", ""))
    short, notices = n <= rules.notice_words, rf"\b(?:{'|'.join(BOILERPLATE)})\b"
    in_notices = F.length(line) - F.length(F.regexp_replace(F.lower(line), notices, ""))
    return ((line.rlike(r"[#*$%&<>!?|=_~^+]{2}") & (noisy > n * rules.noisy_share))
            | (line.rlike(r" [|>»·•/] ") & (separators > n * rules.separator_share))
            | (short & ((F.lower(line).rlike(notices) & (in_notices >= F.length(line) * rules.notice_share))
                        | (line.rlike(r"https?://|»|(?:\.\.\.|…)\s*$") & ~line.rlike(r"[.!?]\s*$"))))
            )


def repeated_word_count(word_array: str) -> tuple[Column, Column, Column]:
    """Three steps to count the words that lie in a window of three words found more than
    once: the windows' hashes, the sorted repeats' starts, and the words they cover.

    Each step must be a column of its own, read by name by the next one.
    """
    w = F.col(word_array)
    windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = F.filter("_ordered", lambda x, j: (x["h"] == F.get(F.col("_ordered"), j - 1)["h"])
                     | (x["h"] == F.get(F.col("_ordered"), j + 1)["h"]))
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, s: F.struct((a["n"] + F.least(F.lit(3), s - a["last"])).alias("n"), s.alias("last")),
        lambda a: a["n"])
    return windows, ordered, F.coalesce(covered, F.lit(0)).cast("long")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Measure every document and judge its lines.

    Adds, replacing columns of these names: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines that
    pass), ``n_kept_words`` and ``kept``. A null or empty text has no words, fails the base
    rules and has an empty clean text. Repeated rows are judged alike, each on its own.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "clean_text", "n_kept_words", "kept"]
    out = docs.drop(*own)
    body = F.coalesce(F.col(text), F.lit(""))
    out = out.withColumn("_words", words(F.col(text)))
    windows, ordered, covered = repeated_word_count("_words")
    out = out.select(
        *[c for c in out.columns if c != "_words"],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        windows.alias("_windows"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)).alias("_lines"))
    out = out.withColumn("_ordered", ordered).drop("_windows")
    out = out.withColumn("n_repeat_words", covered).drop("_ordered")
    out = out.withColumn("_clean", F.filter("_lines", lambda x: ~_fails(x, rules)))
    out = out.select(
        *[c for c in out.columns if c not in ("_lines", "_clean")],
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        (F.size("_lines") == F.size("_clean")).alias("_whole"),
        F.array_join("_clean", "\n").alias("clean_text"))
    out = out.withColumn("n_kept_words", F.when(F.col("_whole"), F.col("n_words")).otherwise(n_words(F.col("clean_text")))).drop("_whole")
    out = out.withColumn("base_failed", (F.col("n_words") < 50)
                         | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return out.withColumn("kept", ~F.col("base_failed")
                          & (F.col("n_kept_words") >= rules.least_kept_share * F.col("n_words")))


def document_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its measures and whether the line rules keep it."""
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept", "n_kept_words")
