"""What the corpus operators share: words, scratch tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofold.sources.tables import fresh_folder

#: A word is a run of characters other than space and the control characters \t to \r.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def n_words(text: Column) -> Column:
    """How many words a text has; a null text has none."""
    return F.size(words(text)).cast("long")


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """Whether a table has at most ``max_rows`` rows; reads no more than one row beyond."""
    return df.limit(max_rows + 1).count() <= max_rows


def stored(df: DataFrame) -> DataFrame:
    """The rows written to a table of their own in the shared folder. For loops: unlike a checkpoint,
    the result doesn't carry over what is known about the columns, which grows from round to round."""
    path = fresh_folder(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_bounded(left: DataFrame, right: DataFrame, on: list[str], how: str, max_rows: int) -> DataFrame:
    """Join a wide table with a narrow one. The narrow side is broadcast when it has at
    most ``max_rows`` rows, so that the wide rows stay where they are; beyond that both
    sides are shuffled. ``right`` should be a checkpoint, as it is counted first."""
    return left.join(F.broadcast(right) if small_enough(right, max_rows) else right, on, how)
