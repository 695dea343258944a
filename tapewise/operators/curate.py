"""The tape that reports should count once: one spelling for each value, one row for each installment."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.functions import key_sieve
from tapewise.operators.feed import KEYS

KEPT, COPY, SUPERSEDED = "kept", "copy", "superseded"

# Words of 64 places in which a contract marks its installment numbers.
_WORDS = 4


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def spellings(tape: DataFrame) -> DataFrame:
    """(sector, unified) for every sector that is not in composed form, white space around it removed.

    Spark has no function for the composed form (NFC).  Only distinct values pass
    through Python, and only those with characters beyond ASCII.
    """
    @F.pandas_udf(T.StringType())
    def composed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: unicodedata.normalize("NFC", t))

    sectors = tape.select(trimmed(F.col("sector")).alias("sector")).where(F.col("sector").rlike(r"[^\x00-\x7F]")).distinct()
    return sectors.withColumn("unified", composed("sector")).where("unified != sector")


def unified(tape: DataFrame, known: DataFrame) -> DataFrame:
    """The tape with unified product, client_id and sector; `known` is the stored table of `spellings`.

    Spark broadcasts `known` if its files are small, so that rows of a common
    sector stay where they are.
    """
    named = known.select(F.col("sector").alias("_sector"), "unified")
    clean = tape.withColumns({"product": F.upper(trimmed(F.col("product"))), "client_id": trimmed(F.col("client_id")),
                              "sector": trimmed(F.col("sector"))})
    return (clean.join(named, F.col("sector") == F.col("_sector"), "left")
            .withColumn("sector", F.coalesce("unified", "sector")).select(tape.columns))


def repeated_installments(tape: DataFrame) -> DataFrame:
    """(contract_id, installment_no) of every installment that several rows name.

    Contracts are looked at first: one whose rows set fewer places than it has rows may
    name an installment twice.  Rows are counted by installment for those alone, so
    that memory grows with the contracts of a tape and not with its rows.
    """
    named = tape.where(F.col("contract_id").isNotNull() & F.col("installment_no").isNotNull()).select(*KEYS)
    place = F.pmod("installment_no", F.lit(64 * _WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    words = [F.bit_or(F.when(F.floor(place / 64) == i, bit)) for i in range(_WORDS)]
    places = sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words[1:]), F.coalesce(F.bit_count(words[0]), F.lit(0)))
    contracts = named.groupBy("contract_id").agg((F.count("*") > places).alias("several")).where("several")
    candidates, _ = key_sieve.split(named, contracts, ["contract_id"])
    return candidates.groupBy(*KEYS).agg(F.count("*").alias("n")).where("n > 1").select(*KEYS)


def split_repeated(tape: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have copies or other versions in the tape, and those that surely have none.

    A row of the second kind is the only one that names its installment; a row that
    names none may be a copy.  Most rows of a tape thus need no comparison.
    `repeated` is the stored table of `repeated_installments`.
    """
    named = F.col("contract_id").isNotNull() & F.col("installment_no").isNotNull()
    several, others = key_sieve.split(tape, repeated, KEYS)
    return several.union(others.where(~named)), others.where(named)


def with_status(tape: DataFrame) -> DataFrame:
    """Add `status`: kept, copy (equal to an earlier row but for row_seq) or superseded (by a later version).

    Of the versions of an installment, named by contract_id and installment_no,
    the latest stays; a row without one of them cannot be matched and stays.
    Groups shrink before the shuffle, and rows find their status by row_seq, so
    very many copies of a row do not meet in one task.
    """
    values = [c for c in tape.columns if c != "row_seq"]
    firsts = tape.groupBy(*values).agg(F.min("row_seq").alias("row_seq"))
    named = F.col("contract_id").isNotNull() & F.col("installment_no").isNotNull()
    latest = firsts.where(named).groupBy("contract_id", "installment_no").agg(F.max("row_seq").alias("_latest"))
    firsts = firsts.select(F.col("row_seq").alias("_first"))
    return (tape.join(firsts, F.col("row_seq") == F.col("_first"), "left")
            .join(latest.select("_latest"), F.col("row_seq") == F.col("_latest"), "left")
            .withColumn("status", F.when(F.col("_first").isNull(), COPY)
                        .when(named & F.col("_latest").isNull(), SUPERSEDED).otherwise(KEPT))
            .drop("_first", "_latest"))
