"""Balances over time: how they move between dates, test provision rates and turn into future cash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions import buckets, state
from tapewise.functions.dates import as_date
from tapewise.operators.returns import with_provision_rate


def balance_movement(portfolio: DataFrame, dates) -> DataFrame:
    """The bridge from each of `dates` to the next: from_date, to_date, opening, originated, collected, fines, discounts, closing.

    opening + originated + fines - collected - discounts = closing.  An
    installment counts from its origination on.  What its own balance moves
    beyond face added and money collected is a fine where the borrower paid more
    than was owed, and a discount where a smaller payment settled it.  Each row is
    looked at for every period, and sums are combined before they are shuffled.
    """
    days = sorted(map(str, dates))
    periods = F.array(*[F.struct(as_date(a).alias("from_date"), as_date(b).alias("to_date")) for a, b in zip(days, days[1:])])
    rows = portfolio.select("orig_date", "due_date", "pay_date", "face", "paid", "curve", F.inline(periods))

    def at(date: str, column: str):
        later = F.coalesce(F.col("orig_date") > F.col(date), F.lit(False))
        return F.when(later, F.lit(0.0)).otherwise(state.state_columns(F.col(date))[column])

    new = F.coalesce((F.col("orig_date") > F.col("from_date")) & (F.col("orig_date") <= F.col("to_date")), F.lit(False))
    moved = rows.select(
        "from_date", "to_date", at("from_date", "balance").alias("opening"), at("to_date", "balance").alias("closing"),
        F.when(new, F.col("face")).otherwise(F.lit(0.0)).alias("originated"),
        (at("to_date", "paid_asof") - at("from_date", "paid_asof")).alias("collected"))
    gap = F.col("closing") - F.col("opening") - F.col("originated") + F.col("collected")
    total = lambda c, name: F.sum(c).alias(name)
    return moved.withColumn("gap", gap).groupBy("from_date", "to_date").agg(
        total("opening", "opening"), total("originated", "originated"), total("collected", "collected"),
        total(F.greatest("gap", F.lit(0.0)), "fines"), total(F.greatest(-F.col("gap"), F.lit(0.0)), "discounts"),
        total("closing", "closing"))


def with_both_dates(enriched: DataFrame, start, as_of, over_days: int = 90) -> DataFrame:
    """Add each row's `start_balance` and contract bucket at `start`, and its amount over the loss threshold at `as_of`.

    The worst delay at one date and the contagion at the other come from a single
    aggregate over contracts.  Rows without a contract id share contagion and have no bucket.
    """
    then, now = state.state_columns(as_date(start)), state.state_columns(as_date(as_of))
    rows = enriched.withColumns({
        "start_balance": then["balance"], "_start_dpd": then["dpd"], "_settled": now["settled"], "_balance": now["balance"],
        "_over": now["is_open"] & F.coalesce(now["dpd"] > over_days, F.lit(False))})
    key = F.coalesce("contract_id", F.lit("\0"))
    contracts = rows.groupBy(key.alias("_id")).agg(F.max("_start_dpd").alias("_worst"), F.bool_or("_over").alias("_any_over"))
    lost = F.col("_any_over") & ~F.col("_settled")
    return (rows.join(contracts, key == F.col("_id"), "left")
            .withColumns({"over_amount": F.when(lost, F.col("_balance")).otherwise(F.lit(0.0)),
                          "contract_bucket": buckets.bucket(F.when(F.col("contract_id").isNotNull(), F.col("_worst")))})
            .drop("_start_dpd", "_settled", "_balance", "_over", "_id", "_worst", "_any_over"))


def provision_backtest(rows: DataFrame, start, provisions: DataFrame | None = None) -> DataFrame:
    """Per contract bucket at `start`: what of its balance is lost since, next to its provision rate.

    `rows` are those of `with_both_dates` that count; later originations leave.
    shortfall is the loss beyond the provision, negative where it was more than enough.
    """
    rated = with_provision_rate(rows.where(F.col("orig_date") <= as_date(start)).groupBy("contract_bucket").agg(
        F.sum("start_balance").alias("start_balance"), F.sum("over_amount").alias("lost")), provisions)
    loss = F.when(F.col("start_balance") != 0, F.col("lost") * 100.0 / F.col("start_balance")).otherwise(F.lit(0.0))
    return rated.select("contract_bucket", "start_balance", "lost", loss.alias("loss_pct"), "provision_pct",
                        (F.col("lost") - F.col("start_balance") * F.col("provision_pct") / 100.0).alias("shortfall"))


def cash_forecast(portfolio: DataFrame, as_of, provisions: DataFrame | None = None) -> DataFrame:
    """Per month of future due dates: money scheduled, expected after provisions, and its present value."""
    rows = with_provision_rate(portfolio.where(F.col("is_open") & (F.col("due_date") > as_date(as_of))), provisions)
    kept = 1 - F.col("provision_pct") / 100.0
    return rows.groupBy(F.trunc("due_date", "month").alias("month")).agg(
        F.sum("balance").alias("scheduled"), F.sum(F.col("balance") * kept).alias("expected"),
        F.sum(F.col("residual_pv") * kept).alias("expected_pv"))
