"""Concentration: exposure KPIs, exposure by dimension, top debtors and client exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _client_balances(portfolio: DataFrame) -> DataFrame:
    return (portfolio.where(F.col("client_id").isNotNull())
            .groupBy("client_id").agg(F.sum("balance").alias("balance")))


def _top(client_balances: DataFrame, k: int) -> DataFrame:
    # A distributed top-k: each partition keeps k rows, then the k best are merged.
    return client_balances.orderBy(F.desc("balance"), F.asc("client_id")).limit(k)


def portfolio_kpis(portfolio: DataFrame, k: int = 10) -> DataFrame:
    """Total open exposure, distinct clients, exposure per client and the top-k share.

    Totals are scalar subqueries, so the one-row result needs no join.
    """
    total = portfolio.select(F.coalesce(F.sum("balance"), F.lit(0.0))).scalar()
    clients_df = _client_balances(portfolio)
    clients = clients_df.select(F.count(F.lit(1))).scalar()
    top_sum = _top(clients_df, k).agg(F.coalesce(F.sum("balance"), F.lit(0.0)).alias("top"))
    return top_sum.select(
        total.alias("total_exposure"),
        clients.alias("clients"),
        F.when(clients > 0, total / clients).otherwise(F.lit(0.0)).alias("per_client"),
        F.when(total > 0, F.col("top") * 100.0 / total).otherwise(F.lit(0.0)).alias("top10_pct"),
    )


def exposure_by(portfolio: DataFrame, dimension: str) -> DataFrame:
    """Open balance per non-null value of `dimension`; sector and rating by value, state by balance."""
    agg = (portfolio.where(F.col(dimension).isNotNull())
           .groupBy(dimension).agg(F.sum("balance").alias("balance")))
    if dimension == "state":
        return agg.orderBy("balance", dimension)
    return agg.orderBy(dimension)


def top_debtors(portfolio: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the largest open balance (ties by client id) and their share of exposure."""
    total = portfolio.select(F.coalesce(F.sum("balance"), F.lit(0.0))).scalar()
    top = _top(_client_balances(portfolio), k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("balance"), F.asc("client_id")))
    return top.select(rank.alias("rank"), "client_id", "balance",
                      F.when(total != 0, F.col("balance") * 100.0 / total).alias("share_pct"))


def client_exposure(portfolio: DataFrame) -> DataFrame:
    """Per client: open balance, distinct contracts and worst contract bucket ordinal."""
    return (portfolio.where(F.col("client_id").isNotNull())
            .groupBy("client_id").agg(F.sum("balance").alias("balance"),
                                      F.count_distinct("contract_id").alias("contracts"),
                                      F.max("contract_bucket_ord").alias("worst_bucket_ord")))


def delinquency_by_product(portfolio: DataFrame) -> DataFrame:
    """Per product: open balance, the part past due, the part over the loss threshold, and shares.

    `overdue` counts open balance with days past due above 0 and `over` the
    contagion amount (whole contracts with an installment over the threshold).
    """
    agg = (portfolio.where(F.col("product").isNotNull()).groupBy("product")
           .agg(F.sum("balance").alias("balance"),
                F.coalesce(F.sum(F.when(F.col("dpd") > 0, F.col("balance"))), F.lit(0.0)).alias("overdue"),
                F.sum("over_amount").alias("over"),
                F.count_distinct("contract_id").alias("contracts")))
    pct = lambda c: F.when(F.col("balance") > 0, F.col(c) * 100.0 / F.col("balance")).otherwise(F.lit(0.0))
    return agg.select("product", "contracts", "balance", "overdue", "over",
                      pct("overdue").alias("overdue_pct"), pct("over").alias("over_pct"))
