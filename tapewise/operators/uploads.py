"""Uploaded tape files as portfolios of their own, all worked on by the same job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.dates import as_date


def with_selection(snap: DataFrame) -> DataFrame:
    """Add `selected`: whether a row belongs to its file's default portfolio.

    Rows without a product or cohort leave, unless no row of their file has one.
    """
    present = snap.groupBy(F.col("file_name").alias("_file")).agg(
        F.bool_or(F.col("product").isNotNull()).alias("_product"), F.bool_or(F.col("cohort").isNotNull()).alias("_cohort"))
    keep = (F.col("product").isNotNull() | ~F.col("_product")) & (F.col("cohort").isNotNull() | ~F.col("_cohort"))
    return (snap.join(present, F.col("file_name") == F.col("_file")).withColumn("selected", keep)
            .drop("_file", "_product", "_cohort"))


def aging_by_file(portfolio: DataFrame) -> DataFrame:
    """Balance per file, cohort and contract bucket with its share of the file's cohort."""
    agg = portfolio.groupBy("file_name", "cohort", F.col("contract_bucket").alias("bucket")).agg(F.sum("balance").alias("balance"))
    total = F.sum("balance").over(Window.partitionBy("file_name", "cohort"))
    return agg.withColumn("share_pct", F.when(total != 0, F.col("balance") * 100.0 / total).otherwise(F.lit(0.0)))


def headline_figures(files: DataFrame, snap: DataFrame, as_of, top: int = 10) -> DataFrame:
    """One row per file of `files`: rows loaded and the main figures of its default portfolio, 0 where it has none.

    Figures are summed per contract and client before files are put together, so
    that one large file is spread over many tasks.
    """
    chosen = F.col("selected")
    of_chosen = lambda c: F.sum(F.when(chosen, F.col(c)))
    first = chosen & (F.col("installment_no") == 1) & (F.col("due_date") <= as_date(as_of))
    contracts = snap.groupBy("file_name", "contract_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.min_by("disbursed", F.when(chosen, F.col("row_seq"))).alias("originated"),
        of_chosen("face").alias("face_total"), of_chosen("balance").alias("exposure"), of_chosen("over_amount").alias("over"),
        F.sum(F.when(first, F.col("face"))).alias("first_face"),
        F.sum(F.when(first & F.col("is_default"), F.col("balance"))).alias("first_default"))
    sums = [c for c in contracts.columns if c not in ("file_name", "contract_id")]
    totals = contracts.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in sums])
    clients = snap.where(chosen & F.col("client_id").isNotNull()).groupBy("file_name", "client_id").agg(F.sum("balance").alias("balance"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("balance")))
    largest = clients.withColumn("rank", rank).where(F.col("rank") <= top).groupBy("file_name").agg(F.sum("balance").alias("top"))
    rows = (files.select("file_name").join(totals, "file_name", "left")
            .join(clients.groupBy("file_name").agg(F.count(F.lit(1)).alias("clients")), "file_name", "left")
            .join(largest, "file_name", "left").fillna(0))
    pct = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) * 100.0 / F.col(whole)).otherwise(F.lit(0.0))
    return rows.select("file_name", "loaded_rows", "originated", "face_total", "exposure", "clients",
                       pct("top", "exposure").alias("top10_pct"), pct("first_default", "first_face").alias("fpd_pct"),
                       pct("over", "face_total").alias("over_pct"))
