"""Tape validation: data-quality counts and repeated installments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.schema import TAPE_COLUMNS

QUALITY_CHECKS = [
    "null_contract_id", "null_installment_no", "null_orig_date", "null_due_date", "null_product",
    "null_client_id", "pay_before_orig", "paid_without_date", "rate_above_one", "repeated_row",
]


def tape_quality_report(tape: DataFrame) -> DataFrame:
    """Rows failing each of ten checks; every check is present, with 0 when nothing fails.

    `repeated_row` counts rows equal to an earlier row in every column but
    row_seq (nulls equal): grouped with a map-side combine, so a large group of
    copies shrinks before the shuffle.
    """
    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    simple = tape.agg(
        count_if(F.col("contract_id").isNull()).alias("null_contract_id"),
        count_if(F.col("installment_no").isNull()).alias("null_installment_no"),
        count_if(F.col("orig_date").isNull()).alias("null_orig_date"),
        count_if(F.col("due_date").isNull()).alias("null_due_date"),
        count_if(F.col("product").isNull()).alias("null_product"),
        count_if(F.col("client_id").isNull()).alias("null_client_id"),
        count_if(F.col("pay_date") < F.col("orig_date")).alias("pay_before_orig"),
        count_if(F.col("pay_date").isNull() & (F.col("paid") > 0)).alias("paid_without_date"),
        count_if(F.col("rate") > 1).alias("rate_above_one"),
    )
    others = [c for c in tape.columns if c != "row_seq"]
    repeated = (tape.groupBy(*others).agg(F.count(F.lit(1)).alias("n"))
                .select(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")).scalar())
    wide = simple.withColumn("repeated_row", repeated)
    return wide.unpivot([], QUALITY_CHECKS, "check", "failing_rows").select(
        "check", F.col("failing_rows").cast("bigint"))


def duplicate_installments(tape: DataFrame) -> DataFrame:
    """Installments (contract, number) delivered more than once, with copies told from restatements.

    n_versions counts distinct rows ignoring row_seq.  Two grouped aggregates,
    each combined map-side.
    """
    keyed = tape.where(F.col("contract_id").isNotNull() & F.col("installment_no").isNotNull())
    others = [c for c in TAPE_COLUMNS if c not in ("row_seq",) and c in tape.columns]
    versions = keyed.groupBy(*others).agg(F.count(F.lit(1)).alias("n"), F.min("row_seq").alias("lo"),
                                          F.max("row_seq").alias("hi"))
    per = versions.groupBy("contract_id", "installment_no").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_row_seq"), F.max("hi").alias("last_row_seq"))
    return per.where(F.col("n_rows") >= 2).select(
        "contract_id", "installment_no", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
        "first_row_seq", "last_row_seq")
