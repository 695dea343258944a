"""Origination: disbursed volume, cohort volumes and disbursement-weighted terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.schema import BUSINESS_DAYS_PER_MONTH


def originated_volume(portfolio: DataFrame) -> DataFrame:
    """Sum of each contract's disbursement (from its first row by row_seq) and the contract count.

    All null contract ids form one contract.  One row; zeros for an empty portfolio.
    """
    per_contract = portfolio.groupBy("contract_id").agg(F.min_by("disbursed", "row_seq").alias("d"))
    return per_contract.agg(F.coalesce(F.sum("d"), F.lit(0.0)).alias("originated"),
                            F.count(F.lit(1)).alias("contracts"))


def cohort_volumes(portfolio: DataFrame) -> DataFrame:
    """Face and acquisition value per cohort, over all rows including repeated ones."""
    return portfolio.groupBy("cohort").agg(F.sum("face").alias("face_total"),
                                           F.sum("acquisition").alias("acquisition_total"))


def origination_summary(portfolio: DataFrame) -> DataFrame:
    """Per cohort: volumes, contracts, disbursement-weighted rate and term, average ticket.

    Per cohort and non-null contract: w = largest disbursed, r = rate of its first
    row, t = largest business-day term.  The cohort sums of the volumes ride
    through both aggregation levels, so no join is needed.
    """
    per_contract = portfolio.groupBy("cohort", "contract_id").agg(
        F.max("disbursed").alias("w"),
        F.min_by("rate", "row_seq").alias("r"),
        F.max("term_bd").alias("t"),
        F.sum("face").alias("face"),
        F.sum("acquisition").alias("acq"),
    )
    is_contract = F.col("contract_id").isNotNull()
    agg = per_contract.groupBy("cohort").agg(
        F.sum("face").alias("face_total"),
        F.sum("acq").alias("acquisition_total"),
        F.count(F.when(is_contract, F.lit(1))).alias("contracts"),
        F.sum(F.when(is_contract, F.col("w"))).alias("W"),
        F.sum(F.when(is_contract, F.col("r") * F.col("w"))).alias("RW"),
        F.sum(F.when(is_contract & F.col("t").isNotNull(), F.col("t") * F.col("w"))).alias("TW"),
    )
    positive = F.coalesce(F.col("W") > 0, F.lit(False))
    return agg.select(
        "cohort", "face_total", "acquisition_total", "contracts",
        F.when(positive, F.coalesce(F.col("RW"), F.lit(0.0)) * 100.0 / F.col("W")).otherwise(0.0).alias("weighted_rate_pct"),
        F.when(positive, F.coalesce(F.col("TW"), F.lit(0.0)) / F.col("W") / float(BUSINESS_DAYS_PER_MONTH))
        .otherwise(0.0).alias("weighted_term_months"),
        F.when(positive, F.col("W") / F.col("contracts")).otherwise(0.0).alias("avg_ticket"),
    )
