"""Filter a large table by a set of keys or hashes without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # 64-bit words of the broadcast bit table, at most


def _word(value: Column, words: int) -> Column:
    return F.pmod(value, F.lit(words))


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(value, 40), F.lit(64)).cast("int"))


def _table_words(count: int) -> int:
    return min(FILTER_WORDS, max(64, count // 4))


def maybe_member(df: DataFrame, column: Column, members: DataFrame, count: int) -> DataFrame:
    """Rows of ``df`` whose long ``column`` may be among the ``count`` distinct longs of ``members``.

    A bit table of bounded size is broadcast, so ``df`` is not shuffled. Some
    other rows pass too, more of them when ``members`` outgrows the table.
    """
    words, value = _table_words(count), F.col(members.columns[0])
    table = members.groupBy(_word(value, words).alias("_word")).agg(F.bit_or(_bit(value)).alias("_bits"))
    found = df.withColumn("_value", column).join(F.broadcast(table), _word(F.col("_value"), words) == F.col("_word"))
    return found.filter(F.col("_bits").bitwiseAND(_bit(F.col("_value"))) != 0).drop("_value", "_word", "_bits")


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` is surely not among those of ``keys``, and all others.

    Both are found with a broadcast bit table of bounded size, without a
    shuffle. ``keys`` is read more than once, so it should be a stored table.
    """
    words, value = _table_words(keys.count()), F.xxhash64(key)
    word = "_" * (1 + max(map(len, df.columns)))  # no column of df has this name
    bits = word + "_"
    table = keys.groupBy(_word(value, words).alias(word)).agg(F.bit_or(_bit(value)).alias(bits))
    marked = df.join(F.broadcast(table), _word(value, words) == F.col(word), "left")
    listed = F.coalesce(F.col(bits).bitwiseAND(_bit(value)) != 0, F.lit(False))
    return marked.filter(~listed).select(*df.columns), marked.filter(listed).select(*df.columns)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among those of ``keys``, a stored table; rows with a null key stay.

    Only rows that may have to go are shuffled, not the others with their texts.
    """
    others, suspects = split_by_keys(df, keys, key)
    return others.unionAll(suspects.join(keys.select(key), key, "left_anti").select(*df.columns))
