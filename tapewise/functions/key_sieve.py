"""Telling apart the rows of a large table that a smaller one may name, without a shuffle.

The keys of the smaller table are hashed to places in a bounded table of bits, which
is broadcast.  A row whose place is not set is surely not named; the others may be,
and only they need a join.  A very large number of keys sets more places, so that more
rows take the join, but the broadcast table does not grow beyond its bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places for bits; 64 of them make a row of the broadcast table, which thus has 2 million rows at most.
PLACES = 1 << 27


def _word_and_bit(columns) -> tuple[F.Column, F.Column]:
    place = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in columns]), F.lit(PLACES))
    return F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))


def split(df: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` whose `columns` may occur in `keys`, and those whose `columns` surely don't.

    A row with a null in `columns` is never named.
    """
    word, bit = _word_and_bit(columns)
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    filled = F.lit(True)
    for c in columns:
        filled = filled & F.col(c).isNotNull()
    marked = df.join(F.broadcast(words), F.when(filled, word) == F.col("_word"), "left")
    named = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(named).select(df.columns), marked.where(~named).select(df.columns)
