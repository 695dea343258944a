"""Payment waterfall: every installment split into a paid leg and an open leg with a status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import buckets
from tapewise.schema import WATERFALL_MICRO


def _legs() -> list[Column]:
    """The paid leg (amount paid by the reference date) and the open leg (balance) of a row, with whether it has them."""
    delta = F.datediff(F.col("pay_date"), F.col("due_date"))
    paid_leg = F.struct(F.lit("paid").alias("leg"), F.col("is_paid").alias("keep"),
                        buckets.paid_macro(delta).alias("macro"), buckets.paid_micro(delta).alias("micro"),
                        F.col("paid_asof").alias("amount"))
    open_leg = F.struct(F.lit("open").alias("leg"), F.col("is_open").alias("keep"),
                        buckets.open_macro(F.col("dpd")).alias("macro"), buckets.open_micro(F.col("dpd")).alias("micro"),
                        F.col("balance").alias("amount"))
    return [paid_leg, open_leg]


def payment_components(portfolio: DataFrame) -> DataFrame:
    """One row per leg: the paid leg and the open leg of each installment.

    Rows without a due date are left out.  A partial payment gives both legs.
    Both legs come from one scan through `inline` over a filtered array.
    """
    legs = F.filter(F.array(*_legs()), lambda x: x["keep"])
    return (portfolio.where(F.col("due_date").isNotNull())
            .select("row_seq", "cohort", F.inline(legs))
            .select("row_seq", "leg", "cohort", "macro", "micro", "amount"))


def payment_waterfall(components: DataFrame) -> DataFrame:
    """Amount and cohort share per cohort and status, in waterfall order."""
    agg = components.groupBy("cohort", "macro", "micro").agg(F.sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("cohort"))
    return agg.select("cohort", "macro", "micro", buckets.status_ord(F.col("micro")).alias("status_ord"), "amount",
                      F.when(total != 0, F.col("amount") * 100.0 / total).otherwise(F.lit(0.0)).alias("share_pct")
                      ).orderBy("cohort", "status_ord")


def waterfall_totals(portfolio: DataFrame) -> DataFrame:
    """Per cohort the amount of each status, of all statuses (`allocated`) and the `original_face`: one aggregate.

    The allocated total and the face differ by fines and discounts.
    """
    due = F.col("due_date").isNotNull()
    allocated = [leg.withField("keep", leg["keep"] & due) for leg in _legs()]
    total = lambda micro, keep, amount: F.struct(F.lit("total").alias("leg"), keep.alias("keep"), F.lit("total").alias("macro"),
                                                 F.lit(micro).alias("micro"), amount.alias("amount"))
    entries = F.array(*allocated, *[total("allocated", leg["keep"], leg["amount"]) for leg in allocated],
                      total("original_face", F.lit(True), F.col("face")))
    return (portfolio.where(F.col("cohort").isNotNull()).select("cohort", F.inline(F.filter(entries, lambda x: x["keep"])))
            .groupBy("macro", "micro", "cohort").agg(F.sum("amount").alias("amount")))


def waterfall_matrix(totals: DataFrame, cohorts) -> DataFrame:
    """`waterfall_totals` as a status x cohort table (gaps 0), the two total rows last.

    Columns: `macro`, `micro`, `status_ord`, then one column per cohort named `yyyy-MM`.
    """
    labels = [f"{c:%Y-%m}" for c in cohorts]
    order = (F.when(F.col("micro") == "allocated", F.lit(len(WATERFALL_MICRO) + 1))
             .when(F.col("micro") == "original_face", F.lit(len(WATERFALL_MICRO) + 2))
             .otherwise(buckets.status_ord(F.col("micro"))))
    return (totals.select("macro", "micro", order.alias("status_ord"), F.date_format("cohort", "yyyy-MM").alias("label"), "amount")
            .groupBy("macro", "micro", "status_ord").pivot("label", labels).agg(F.sum("amount")).fillna(0.0, subset=labels)
            .orderBy("status_ord"))
