"""Aging: balance per cohort and delinquency bucket, long and as matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import buckets
from tapewise.schema import BUCKETS


def share_pct(amount: str, total) -> F.Column:
    """100 * amount / total, 0 when the total is 0."""
    return F.coalesce(F.try_divide(F.col(amount) * 100.0, total), F.lit(0.0))


def aging_by_cohort(portfolio: DataFrame, view: str = "contract") -> DataFrame:
    """Balance per cohort and bucket with its share of the cohort.

    `view` is `contract` (each row aged by its contract's worst delay) or
    `installment` (each row by its own delay).  Zero-balance groups and the
    `unknown` bucket are kept.
    """
    col = "contract_bucket" if view == "contract" else "bucket"
    agg = portfolio.groupBy("cohort", F.col(col).alias("bucket")).agg(F.sum("balance").alias("balance"))
    cohort_total = F.sum("balance").over(Window.partitionBy("cohort"))
    return agg.select("cohort", "bucket", "balance",
                      F.when(cohort_total != 0, F.col("balance") * 100.0 / cohort_total)
                      .otherwise(F.lit(0.0)).alias("share_pct"))


def aging_by_cohort_of_rows(rows: DataFrame) -> DataFrame:
    """`aging_by_cohort` in the contract view, from each row's contract_id, cohort, balance, dpd and whether it is `selected`.

    Rows are summed up per contract and cohort before they are shuffled; a
    contract's worst delay covers all its rows, selected or not.
    """
    parts = rows.groupBy("contract_id", "cohort").agg(
        F.max("dpd").alias("dpd"), F.bool_or("selected").alias("selected"),
        F.sum(F.when(F.col("selected"), F.col("balance"))).alias("balance"))
    worst = F.max("dpd").over(Window.partitionBy("contract_id"))
    bucket = buckets.bucket(F.when(F.col("contract_id").isNotNull(), worst))
    return aging_by_cohort(parts.withColumn("contract_bucket", bucket).where("selected"))


def aging_totals(portfolio: DataFrame) -> DataFrame:
    """Rows, balance and amount over the loss threshold per contract bucket."""
    return portfolio.groupBy(F.col("contract_bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("balance").alias("balance"), F.sum("over_amount").alias("over_amount"))


def aging_matrix(aging: DataFrame) -> DataFrame:
    """Cohort x bucket balances in bucket order, gaps as 0, `unknown` left out, plus a row total."""
    wide = aging.groupBy("cohort").pivot("bucket", BUCKETS).agg(F.sum("balance")).fillna(0.0, subset=BUCKETS)
    total = sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0]))
    return wide.select("cohort", *BUCKETS, total.alias("total"))


def aging_share_matrix(matrix: DataFrame) -> DataFrame:
    """Each bucket as a percentage of the cohort's known-bucket total; 0 on a zero total."""
    return matrix.select("cohort", *[
        F.when(F.col("total") != 0, F.col(b) * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias(b)
        for b in BUCKETS])
