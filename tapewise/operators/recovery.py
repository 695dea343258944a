"""What is recovered of defaulted contracts, by month since default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import state
from tapewise.functions.dates import as_date, month_index


def first_defaults(rows: DataFrame, as_of, over_days: int = 90) -> DataFrame:
    """Per contract, the first day up to `as_of` on which one of its installments is owed over `over_days` past due.

    `first` holds that day (`defaulted`) and the installment's row_seq.
    """
    late = F.date_add("due_date", over_days + 1)
    owed = (late <= as_date(as_of)) & state.state_columns(late)["is_open"]
    # A condition inside the aggregate: as a filter, the planner would derive more filters from it without end.
    return rows.groupBy(F.col("contract_id").alias("_id")).agg(
        F.min(F.when(owed, F.struct(late.alias("defaulted"), "row_seq"))).alias("first")).where("first is not null")


def recovery_after_default(portfolio: DataFrame, as_of, over_days: int = 90) -> DataFrame:
    """Per month of default and month since: contracts, their exposure at default and the share recovered so far.

    A contract defaults once, even if it cures.  Everything it pays after that day
    is a recovery, fines too, so that the share can pass 100 %.  Rows without a
    contract id or due date take no part.  The contracts' first defaults are one
    aggregate joined back; sums are combined by month before anything else moves.
    """
    rows = (portfolio.where(F.col("contract_id").isNotNull() & F.col("due_date").isNotNull())
            .select("contract_id", "row_seq", "due_date", "pay_date", "face", "paid", "curve"))
    defaults = first_defaults(rows, as_of, over_days)
    day = F.col("first.defaulted")
    joined = rows.join(defaults, F.col("contract_id") == F.col("_id")).withColumn("defaulted", day)
    recovery = F.coalesce((F.col("pay_date") > day) & (F.col("pay_date") <= as_date(as_of)), F.lit(False))
    by_month = joined.groupBy(
        F.trunc("defaulted", "month").alias("default_month"),
        F.when(recovery, month_index(F.col("pay_date")) - month_index(day)).otherwise(F.lit(0)).cast("int").alias("m"),
    ).agg(F.count(F.when(F.col("row_seq") == F.col("first.row_seq"), 1)).alias("contracts"),
          F.sum(state.state_columns(F.col("defaulted"))["balance"]).alias("exposure"),
          F.sum(F.when(recovery, F.col("paid")).otherwise(F.lit(0.0))).alias("recovered"))
    # From here on there is one row for each pair of months.
    months = by_month.groupBy("default_month").agg(
        F.sum("contracts").alias("contracts"), F.sum("exposure").alias("exposure"),
        F.map_from_entries(F.collect_list(F.struct("m", "recovered"))).alias("paid_in"))
    age = month_index(as_date(as_of)) - month_index(F.col("default_month"))
    each = months.select("*", F.explode(F.sequence(F.lit(0), age.cast("int"))).alias("m"))
    so_far = F.sum(F.coalesce(F.try_element_at("paid_in", F.col("m")), F.lit(0.0))).over(
        Window.partitionBy("default_month").orderBy("m"))
    return (each.withColumn("recovered", so_far)
            .select("default_month", "m", "contracts", "exposure", "recovered",
                    (F.col("recovered") * 100.0 / F.col("exposure")).alias("pct")))
