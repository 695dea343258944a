"""Approximate aggregates for very large tapes: distinct clients, balance quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_clients(tape: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per cohort (relative standard deviation `rsd`)."""
    return (tape.where(F.col("orig_date").isNotNull())
            .groupBy(F.trunc("orig_date", "month").alias("cohort"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("bigint").alias("clients_approx")))


def approx_balance_quantiles(portfolio: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-contract open balance (contracts above 0.01).

    `percentile_approx` keeps a mergeable sketch per partition; its rank error
    is about 1/accuracy of the count.
    """
    per_contract = (portfolio.where(F.col("contract_id").isNotNull()).groupBy("contract_id")
                    .agg(F.sum("balance").alias("b")).where(F.col("b") > 0.01))
    qs = list(quantiles)
    res = per_contract.agg(F.percentile_approx("b", qs, accuracy).alias("v"))
    return (res.where(F.col("v").isNotNull())
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"), "value"))


def approx_top_debtors(tape: DataFrame, share: float = 0.0075) -> DataFrame:
    """Clients holding more than `share` of all installment rows, with their row counts.

    Counts are exact per-client partial aggregates (combined map-side, so a hot
    client costs one row per partition); the threshold is compared with the
    total row count as a scalar subquery.
    """
    total = tape.select(F.count(F.lit(1))).scalar()
    counts = tape.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > total * share).select("client_id", F.col("n").cast("bigint").alias("rows_approx"))
