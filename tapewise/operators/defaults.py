"""Early default (FPD/SPD/TDP), loss over the threshold, discounts, fines and prepayment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.dates import as_date


def _pct(num: str, den: str) -> F.Column:
    return F.when(F.coalesce(F.col(den) > 0, F.lit(False)), F.col(num) * 100.0 / F.col(den)).otherwise(F.lit(0.0))


def with_contract_face(portfolio: DataFrame) -> DataFrame:
    """Add `contract_face`: the sum of face over the portfolio rows of the same non-null contract.

    A grouped aggregate joined back on the contract key; the join is split by
    adaptive execution when a contract is very large.
    """
    per_contract = (portfolio.where(F.col("contract_id").isNotNull())
                    .groupBy(F.col("contract_id").alias("_cf_id")).agg(F.sum("face").alias("contract_face")))
    return portfolio.join(per_contract, portfolio["contract_id"] == per_contract["_cf_id"], "left").drop("_cf_id")


def _due_installments(portfolio: DataFrame, as_of, numbers) -> DataFrame:
    return portfolio.where(F.col("installment_no").isin(list(numbers)) & (F.col("due_date") <= as_date(as_of)))


def payment_default(portfolio: DataFrame, as_of, n: int = 1, view: str = "installment") -> DataFrame:
    """Default on installment `n` per cohort: defaulted amount over the base of due rows.

    Installment view: base = face, defaulted = balance of defaulted rows.
    Contract view: each row weighs its contract's whole portfolio face.
    """
    return _early_default(portfolio, as_of, [n], view).where(F.col("installment_no") == n).drop("installment_no")


def _weighed(portfolio: DataFrame, view: str) -> tuple[DataFrame, F.Column, F.Column]:
    """The portfolio with each row's base and its defaulted amount under the view."""
    if view == "contract":
        return (with_contract_face(portfolio), F.col("contract_face"),
                F.when(F.col("is_default"), F.col("contract_face")))
    return portfolio, F.col("face"), F.when(F.col("is_default"), F.col("balance")).otherwise(F.lit(0.0))


def _early_default(portfolio: DataFrame, as_of, numbers, view: str) -> DataFrame:
    src, base, bad = _weighed(portfolio, view)
    rows = _due_installments(src, as_of, numbers)
    agg = rows.groupBy("cohort", "installment_no").agg(
        F.coalesce(F.sum(base), F.lit(0.0)).alias("base"), F.coalesce(F.sum(bad), F.lit(0.0)).alias("defaulted"))
    return agg.select("cohort", "installment_no", "base", "defaulted", _pct("defaulted", "base").alias("pct"))


def early_default_rates(portfolio: DataFrame, as_of, view: str = "installment") -> DataFrame:
    """FPD, SPD and TDP side by side for every cohort with a due first installment."""
    long = _early_default(portfolio, as_of, [1, 2, 3], view)
    wide = long.groupBy("cohort").agg(*[
        F.max(F.when(F.col("installment_no") == i, F.col("pct"))).alias(name)
        for i, name in [(1, "fpd_pct"), (2, "spd_pct"), (3, "tdp_pct")]])
    return wide.where(F.col("fpd_pct").isNotNull())


def over_loss_matured(portfolio: DataFrame, as_of, over_days: int = 90) -> DataFrame:
    """Loss over the threshold per cohort on rows due at least `over_days` ago."""
    rows = portfolio.where(F.datediff(as_date(as_of), F.col("due_date")) >= over_days)
    return over_loss_diluted(rows)


def over_loss_diluted(portfolio: DataFrame) -> DataFrame:
    """Loss over the threshold per cohort over all of its rows."""
    agg = portfolio.groupBy("cohort").agg(F.sum("over_amount").alias("over"), F.sum("face").alias("face_total"))
    return agg.select("cohort", "over", "face_total", _pct("over", "face_total").alias("pct"))


def default_vs_loss(portfolio: DataFrame, as_of, over_days: int = 90, view: str = "installment") -> DataFrame:
    """FPD (under the view of `payment_default`) next to matured and diluted loss with numerators and denominators.

    Rows are the FPD cohorts; when there are none, the matured-loss cohorts
    with FPD 0.  One conditional aggregate computes all three measures.
    """
    portfolio, base, bad = _weighed(portfolio, view)
    a = as_date(as_of)
    first_due = (F.col("installment_no") == 1) & (F.col("due_date") <= a)
    matured = F.datediff(a, F.col("due_date")) >= over_days
    agg = portfolio.groupBy("cohort").agg(
        F.count(F.when(first_due, 1)).alias("_n_fpd"),
        F.coalesce(F.sum(F.when(first_due, base)), F.lit(0.0)).alias("_fpd_base"),
        F.coalesce(F.sum(F.when(first_due, bad)), F.lit(0.0)).alias("_fpd_bad"),
        F.count(F.when(matured, 1)).alias("_n_mat"),
        F.sum(F.when(matured, F.col("over_amount"))).alias("matured_over"),
        F.sum(F.when(matured, F.col("face"))).alias("matured_face"),
        F.sum("over_amount").alias("diluted_over"),
        F.sum("face").alias("diluted_face"),
    )
    any_fpd = agg.select(F.coalesce(F.max(F.col("_n_fpd") > 0), F.lit(False))).scalar()
    keep = F.when(any_fpd, F.col("_n_fpd") > 0).otherwise(F.col("_n_mat") > 0)
    fpd = F.when(any_fpd, _pct("_fpd_bad", "_fpd_base")).otherwise(F.lit(0.0))
    mat_pct = F.when(F.col("_n_mat") > 0, _pct("matured_over", "matured_face"))
    return agg.where(keep).select(
        "cohort", fpd.alias("fpd_pct"),
        "matured_over", "matured_face", mat_pct.alias("matured_pct"),
        "diluted_over", "diluted_face", _pct("diluted_over", "diluted_face").alias("diluted_pct"))


def discount_and_fines(portfolio: DataFrame) -> DataFrame:
    """Per cohort: discounts granted on settled early payments and fines on late ones."""
    return portfolio.groupBy("cohort").agg(
        F.coalesce(F.sum(F.when(F.col("settled") & (F.col("paid") < F.col("face")), F.col("face") - F.col("paid"))),
                   F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum(F.when(F.col("is_paid") & (F.col("paid") > F.col("face")), F.col("paid") - F.col("face"))),
                   F.lit(0.0)).alias("fines"),
        F.sum("paid_asof").alias("paid_total"),
        F.sum("face").alias("face_total"),
    )


def prepayment_by_cohort(portfolio: DataFrame) -> DataFrame:
    """Share of each cohort's face paid before its due date by the reference date."""
    early = F.col("is_paid") & F.coalesce(F.col("pay_date") < F.col("due_date"), F.lit(False))
    agg = portfolio.groupBy("cohort").agg(
        F.coalesce(F.sum(F.when(early, F.col("face"))), F.lit(0.0)).alias("prepaid_face"),
        F.sum("face").alias("face_total"))
    return agg.select("cohort", "prepaid_face", "face_total", _pct("prepaid_face", "face_total").alias("prepaid_pct"))
