"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "<null>"
_MICROS_PER_DAY = 86_400_000_000
# Rows without a join key match nothing; they are spread over so many salts.
NULL_KEY_SALTS = 1000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone.

    A zone-less timestamp already is a UTC wall clock, so its date is taken as is.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(name)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def as_text(c: str | Column) -> Column:
    """Canonical text of a value for hashing: dates yyyy-MM-dd, decimals with their
    scale, booleans true/false, integers in plain decimal, NULL as ``<null>``."""
    return F.coalesce(col(c).cast("string"), F.lit(NULL_TEXT))


def sha256_of(fields: Iterable[str | Column]) -> Column:
    """Lowercase hex SHA-256 of the fields' text joined by ``|``."""
    return F.sha2(F.concat_ws("|", *[as_text(f) for f in fields]), 256)


def _framed(c: Column, dtype: T.DataType) -> Column:
    """A value's text, framed so that values put one after another cannot be mistaken for others:
    strings and arrays are led by their length, other values end with a bar. NULL is ``-|``."""
    if isinstance(dtype, T.ArrayType):
        items = F.concat_ws("", F.transform(c, lambda x: _framed(x, dtype.elementType)))
        text = F.concat(F.array_size(c).cast("string"), F.lit(":"), items)
    elif isinstance(dtype, T.StringType):
        text = F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)
    else:
        plain = F.unix_micros(c) if isinstance(dtype, T.TimestampType) else c
        text = F.concat(plain.cast("string"), F.lit("|"))
    return F.coalesce(text, F.lit("-|"))


def row_digest(df: DataFrame, names: Sequence[str]) -> Column:
    """128 bits that are equal for equal rows, NULLs included, and differ for others. For columns
    of simple types and arrays of them."""
    text = F.concat(*[_framed(F.col(n), df.schema[n].dataType) for n in names])
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: NULL equals NULL, NULL differs from any value."""
    return ~col(a).eqNullSafe(col(b))


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    out = None
    for a, b in pairs:
        d = differs(a, b)
        out = d if out is None else (out | d)
    return out if out is not None else F.lit(False)


def desc_all(names: Sequence[str]) -> list[Column]:
    """Descending sort keys with NULLs last, in the given order."""
    return [F.col(n).desc_nulls_last() for n in names]


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``.

    Planned as a ``row_number() = 1`` window, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: a hot key is cut to one row per map
    task before it is exchanged, so skew never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; NULL counts as false. Never NULL."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def salt_hot_keys(big: DataFrame, big_key: str, spread_by: str, small: DataFrame, small_key: str,
                  hot_rows: int, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepare an equi-join whose big side may hold a hot key.

    Keys with more than ``hot_rows`` rows on the big side get ``ceil(n / hot_rows)``
    salts: each big row takes one by hashing ``spread_by``, and the small side's
    rows of that key are copied to every salt. Both sides gain ``_salt``; join on
    the key and ``_salt``. Rows without a key match nothing and are spread evenly. At most
    ``rows / hot_rows`` keys can be hot, which bounds the broadcast list of them; other keys
    keep salt 0 and are not copied. Where ``big`` is costly to make twice, ``counted`` is a
    cheaper table whose rows per ``big_key`` tell the hot keys.
    """
    hot = F.broadcast(
        (big if counted is None else counted).where(F.col(big_key).isNotNull()).groupBy(big_key).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(F.col(big_key).alias("_hot"), F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")))
    salted_big = (big.join(hot, F.col(big_key) == F.col("_hot"), "left")
                  .withColumn("_salt", F.when(F.col(big_key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_SALTS)).cast("int"))
                              .when(F.col("_salts").isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64(spread_by), F.col("_salts")).cast("int")))
                  .drop("_hot", "_salts"))
    salted_small = (small.join(hot, F.col(small_key) == F.col("_hot"), "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                                                   .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
                    .drop("_hot", "_salts"))
    return salted_big, salted_small
