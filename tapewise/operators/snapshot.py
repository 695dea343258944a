"""Point-in-time state of every installment and contract on a reference date.

`snapshot` is the one place where the state rules, the default flags, the
contract contagion and both aging buckets are put together; every report runs
on its output.  Contract-level values (any installment over the loss threshold,
worst days past due) come from one grouped aggregate joined back on the
contract key.  The aggregate combines map-side and the join is a sort-merge
join that adaptive execution splits when one contract is very large, so no
single task has to hold a whole hot contract.

A tape may have been delivered without a date or the contract column.  Without
due_date or pay_date nothing is known to be paid or late: every balance is the
face, and every row is current.  Without contract_id each row is a contract of
its own, so nothing is joined.  A column that is there but null is not absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.functions import business_days as bd
from tapewise.functions import buckets, state
from tapewise.functions.dates import as_date
from tapewise.operators.enrich import absent

SNAPSHOT_COLUMNS = [
    "snapshot_date", "row_seq", "cohort", "curve", "is_paid", "paid_asof", "settled", "balance", "dpd",
    "is_open", "is_default", "installment_over", "contract_over", "is_over", "over_amount", "bucket",
    "contract_bucket", "residual_pv",
]


def with_state(enriched: DataFrame, as_of) -> DataFrame:
    """Add is_paid, paid_asof, settled, balance, dpd and is_open at `as_of`."""
    if absent(enriched, "due_date", "pay_date"):
        return enriched.withColumns({
            "is_paid": F.lit(False), "paid_asof": F.lit(0.0), "settled": F.lit(False), "balance": F.col("face"),
            "dpd": F.lit(0), "is_open": state.is_open(F.col("face"))})
    return enriched.withColumns(state.state_columns(as_date(as_of)))


def with_default_flags(df: DataFrame, grace_days: int = 15, over_days: int = 90) -> DataFrame:
    """is_default: open and past the grace period; installment_over: open and past the loss threshold."""
    return df.withColumns({
        "is_default": F.col("is_open") & F.coalesce(F.col("dpd") > grace_days, F.lit(False)),
        "installment_over": F.col("is_open") & F.coalesce(F.col("dpd") > over_days, F.lit(False)),
    })


def with_contract_flags(df: DataFrame, within: str | None = None) -> DataFrame:
    """Contagion and the contract's worst delay, over all rows of each contract.

    All rows with a null contract id form one contract for contagion; they get
    no worst delay.  The plain equality lets Spark leave the join out of reports
    that use none of its columns.

    Without a contract column, or without dates to be late by, each row stands alone.
    Where `df` holds several tapes, the column `within` tells them apart.
    """
    if absent(df, "contract_id", "due_date", "pay_date"):
        return df.withColumns({
            "contract_over": F.col("installment_over"), "worst_dpd": F.col("dpd"), "is_over": F.col("installment_over"),
            "over_amount": F.when(F.col("installment_over"), F.col("balance")).otherwise(F.lit(0.0))})
    key = F.coalesce("contract_id", F.lit("\0"))
    keys = [key.alias("_c_id"), *([F.col(within).alias("_c_tape")] if within else [])]
    per_contract = df.groupBy(*keys).agg(
        F.bool_or("installment_over").alias("_c_over"),
        F.max("dpd").alias("_c_worst"),
    )
    same = (key == F.col("_c_id")) & (F.col(within) == F.col("_c_tape")) if within else key == F.col("_c_id")
    joined = df.join(per_contract, same, "left")
    worst = F.when(F.col("contract_id").isNull(), F.lit(None).cast("int")).otherwise(F.col("_c_worst"))
    is_over = F.coalesce(F.col("_c_over"), F.lit(False)) & ~F.col("settled")
    return joined.withColumns({
        "contract_over": F.coalesce(F.col("_c_over"), F.lit(False)),
        "worst_dpd": worst,
        "is_over": is_over,
        "over_amount": F.when(is_over, F.col("balance")).otherwise(F.lit(0.0)),
    }).drop("_c_id", "_c_tape", "_c_over", "_c_worst")


def with_buckets(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "bucket_ord": buckets.bucket_ord(F.col("dpd")), "bucket": buckets.bucket(F.col("dpd")),
        "contract_bucket_ord": buckets.bucket_ord(F.col("worst_dpd")), "contract_bucket": buckets.bucket(F.col("worst_dpd")),
    })


def residual_pv_column(as_of, ord_as_of: Column) -> Column:
    """Open balance due after `as_of`, discounted over the business days to its due date."""
    days = bd.business_days(ord_as_of, F.col("_ord_due_date"))
    future = F.col("is_open") & F.coalesce(F.col("due_date") > as_date(as_of), F.lit(False))
    return F.when(future, bd.discount(F.col("balance"), F.col("rate"), days)).otherwise(F.col("balance"))


def snapshot(enriched: DataFrame, calendar: DataFrame, as_of, grace_days: int = 15, over_days: int = 90,
             within: str | None = None) -> DataFrame:
    """The full state of every installment at `as_of` (one row per tape row).

    `enriched` is the output of `enrich.enrich`.  Adds the state columns, both
    default flags, contagion (`contract_over`, `is_over`, `over_amount`), the
    installment and contract buckets with ordinals, `worst_dpd`, `residual_pv`
    and `snapshot_date`.  Later originations are not excluded.  `within` names the
    column that tells several tapes apart.
    """
    s = with_contract_flags(with_default_flags(with_state(enriched, as_of), grace_days, over_days), within)
    s = with_buckets(s)
    return s.withColumns({
        "residual_pv": F.col("balance") if absent(s, "due_date") else
        residual_pv_column(as_of, bd.scalar_ordinal(calendar, as_of)),
        "snapshot_date": as_date(as_of),
    })


def filter_options(tape: DataFrame) -> DataFrame:
    """The product and cohort values a user can select (kind, value)."""
    products = tape.select(F.lit("product").alias("kind"), F.col("product").alias("value"))
    cohorts = tape.select(F.lit("cohort").alias("kind"),
                          F.date_format(F.trunc("orig_date", "month"), "yyyy-MM-dd").alias("value"))
    return products.unionByName(cohorts).where(F.col("value").isNotNull()).distinct()


def selection(source: DataFrame, products=None, cohorts=None) -> Column:
    """The condition by which `filter_portfolio` keeps a row of a snapshot."""
    keep = F.lit(True)
    # Whether any row has a product / a cohort: one scalar subquery for both.
    known = [c for c in ("product", "orig_date") if c in source.columns]
    present = source.select(F.struct(*[
        F.coalesce(F.max(F.col(c).isNotNull()), F.lit(False)).alias(c) for c in known])).scalar() if known else None
    for column, value, chosen in (("product", "product", products), ("orig_date", "cohort", cohorts)):
        if chosen is None:
            if column in known:
                keep = keep & (F.col(column).isNotNull() | ~present[column])
        elif len(chosen) > 0:
            keep = keep & F.col(value).isin([as_date(c) if value == "cohort" else c for c in chosen])
    return keep


def filter_portfolio(snap: DataFrame, products=None, cohorts=None, source: DataFrame | None = None) -> DataFrame:
    """Keep the selected products and cohorts; runs after the contract-level flags.

    `None` selects every non-null value (so null products and cohorts leave), a
    list selects those values, and an empty list turns that filter off.  When no
    row of `source` (default: `snap`) has a product, the default product filter
    is off; likewise for cohorts, and for tapes without the column.
    """
    return snap.where(selection(snap if source is None else source, products, cohorts))
