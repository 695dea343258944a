"""Cash flows and yield: terminal values, cohort and contract XIRR, stress and the flow matrix.

`cash_flows` reads the portfolio once and keeps what every cohort yield needs:
disbursements and payments by day, and the remaining book by aging bucket.  Its
size is bounded by cohorts x days, and terminal values, yields under any haircut
or provision rates and the flow matrix all follow from it.  The arrays a group's
solver folds over are bounded by the days the group spans, and the bisection
itself runs on the executors (`functions.xirr`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import buckets
from tapewise.functions.dates import as_date
from tapewise.functions.xirr import with_xirr
from tapewise.schema import DEFAULT_PROVISIONS

OUT, IN, REST = "out", "in", "rest"


def cash_flows(portfolio: DataFrame) -> DataFrame:
    """Per cohort what went out and came in by day, and what remains by contract bucket.

    Columns: cohort, kind, day, contract_bucket, amount, first_day, face and
    acquisition (0 unless the portfolio has it).  `out` rows hold each contract's
    disbursement on the origination of its first row (all null ids are one
    contract), `in` rows the payments, and `rest` rows the present value of the
    remaining book, with first_day the first origination among its contracts.

    Each row of the portfolio gives one entry for its contract and one for its
    payment, so a single aggregate over contracts and days does it all.
    """
    acquisition = F.col("acquisition") if "acquisition" in portfolio.columns else F.lit(0.0)
    own = F.struct(F.lit(False).alias("paid_in"), F.col("contract_id").alias("id"), F.lit(None).cast("date").alias("day"),
                   F.col("residual_pv").alias("amount"), F.col("face").alias("face"), acquisition.alias("acquisition"))
    payment = F.struct(F.lit(True).alias("paid_in"), F.lit(None).cast("string").alias("id"), F.col("pay_date").alias("day"),
                       F.col("paid").alias("amount"), F.lit(0.0).alias("face"), F.lit(0.0).alias("acquisition"))
    entries = portfolio.select(
        "cohort", "row_seq", "orig_date", "disbursed", "contract_bucket_ord",
        F.inline(F.when(F.col("is_paid"), F.array(own, payment)).otherwise(F.array(own))))
    contracts = entries.groupBy("cohort", "paid_in", "id", "day").agg(
        F.min_by("orig_date", "row_seq").alias("start"), F.min_by("disbursed", "row_seq").alias("disbursed"),
        F.min("orig_date").alias("first_day"), F.max("contract_bucket_ord").alias("bucket"),
        *[F.sum(c).alias(c) for c in ("amount", "face", "acquisition")])
    none = F.lit(None)
    flow = lambda kind, day, bucket, amount, first, face, acquired: F.struct(
        F.lit(kind).alias("kind"), day.cast("date").alias("day"), bucket.cast("int").alias("bucket"), amount.alias("amount"),
        first.cast("date").alias("first_day"), face.alias("face"), acquired.alias("acquisition"))
    zero = F.lit(0.0)
    flows = contracts.select("cohort", F.inline(
        F.when(F.col("paid_in"), F.array(flow(IN, F.col("day"), none, F.col("amount"), none, zero, zero)))
        .otherwise(F.array(flow(OUT, F.col("start"), none, -F.col("disbursed"), none, zero, zero),
                           flow(REST, none, F.col("bucket"), F.col("amount"), F.col("first_day"), F.col("face"), F.col("acquisition"))))))
    return (flows.groupBy("cohort", "kind", "day", "bucket")
            .agg(F.min("first_day").alias("first_day"), *[F.sum(c).alias(c) for c in ("amount", "face", "acquisition")])
            .withColumn("contract_bucket", F.when(F.col("kind") == REST, buckets.bucket_label(F.col("bucket")))).drop("bucket"))


def remaining_book(flows: DataFrame) -> DataFrame:
    """The `rest` rows of `cash_flows` under the names that terminal values read."""
    return flows.where(F.col("kind") == REST).withColumnRenamed("amount", "residual_pv")


def terminal_value_haircut(portfolio: DataFrame, haircuts: DataFrame | None = None) -> DataFrame:
    """Per cohort: remaining book at present value and after the cohort's haircut (0 if none)."""
    agg = portfolio.groupBy("cohort").agg(F.sum("residual_pv").alias("residual_pv_total"))
    if haircuts is None:
        out = agg.withColumn("haircut_pct", F.lit(0.0))
    else:
        # One row per calendar month at most, so the table is always small.
        hc = haircuts.select(F.col("cohort").alias("_hc_cohort"), F.col("haircut_pct").alias("_hc"))
        out = (agg.join(F.broadcast(hc), agg["cohort"] == hc["_hc_cohort"], "left")
               .withColumn("haircut_pct", F.coalesce(F.col("_hc"), F.lit(0.0))).drop("_hc_cohort", "_hc"))
    return out.select("cohort", "residual_pv_total", "haircut_pct",
                      (F.col("residual_pv_total") * (1 - F.col("haircut_pct") / 100.0)).alias("terminal_value"))


def with_provision_rate(portfolio: DataFrame, provisions: DataFrame | None) -> DataFrame:
    """Add `provision_pct` for each row's contract bucket; 100 for unknown or unlisted buckets."""
    if provisions is None:
        expr = F.lit(100.0)
        rate = None
        for b, p in DEFAULT_PROVISIONS.items():
            rate = (F.when(F.col("contract_bucket") == b, F.lit(p)) if rate is None
                    else rate.when(F.col("contract_bucket") == b, F.lit(p)))
        return portfolio.withColumn("provision_pct", rate.otherwise(expr))
    pv = provisions.select(F.col("bucket").alias("_pv_bucket"), F.col("provision_pct").alias("_pv"))
    # The provision table has one row per aging bucket.
    return (portfolio.join(F.broadcast(pv), portfolio["contract_bucket"] == pv["_pv_bucket"], "left")
            .withColumn("provision_pct", F.coalesce(F.col("_pv"), F.lit(100.0))).drop("_pv_bucket", "_pv"))


def terminal_value_provisioned(portfolio: DataFrame, provisions: DataFrame | None = None) -> DataFrame:
    """Per cohort: remaining book, its provision by contract bucket and the expected recovery."""
    rows = with_provision_rate(portfolio, provisions)
    agg = rows.groupBy("cohort").agg(
        F.sum("residual_pv").alias("residual_pv_total"),
        F.sum(F.col("residual_pv") * F.col("provision_pct") / 100.0).alias("provision"))
    return agg.select("cohort", "residual_pv_total", "provision",
                      (F.col("residual_pv_total") - F.col("provision")).alias("terminal_value"))


def provision_audit(portfolio: DataFrame, provisions: DataFrame | None = None) -> DataFrame:
    """Per cohort and contract bucket: residual value, provision rate, provision and recovery."""
    rows = with_provision_rate(portfolio, provisions)
    agg = rows.groupBy("cohort", "contract_bucket").agg(
        F.sum("residual_pv").alias("residual_pv_total"), F.first("provision_pct").alias("provision_pct"))
    prov = F.col("residual_pv_total") * F.col("provision_pct") / 100.0
    return agg.select("cohort", "contract_bucket", "residual_pv_total", "provision_pct", prov.alias("provision"),
                      (F.col("residual_pv_total") - prov).alias("recovery"))


def after_haircut(flows: DataFrame, haircuts: DataFrame | None = None) -> DataFrame:
    """`cash_flows` with the remaining book reduced by each cohort's haircut (0 if none)."""
    if haircuts is None:
        return flows
    # One row per calendar month at most, so the table is always small.
    hc = haircuts.select(F.col("cohort").alias("_hc_cohort"), F.col("haircut_pct").alias("_hc"))
    return _reduced(flows.join(F.broadcast(hc), F.col("cohort") == F.col("_hc_cohort"), "left"),
                    F.coalesce("_hc", F.lit(0.0))).drop("_hc_cohort", "_hc")


def after_provision(flows: DataFrame, provisions: DataFrame | None = None) -> DataFrame:
    """`cash_flows` with the remaining book reduced by the provision of each contract bucket."""
    return _reduced(with_provision_rate(flows, provisions), F.col("provision_pct")).drop("provision_pct")


def _reduced(flows: DataFrame, percent: Column) -> DataFrame:
    left = F.when(F.col("kind") == REST, F.col("amount") * (1 - percent / 100.0)).otherwise(F.col("amount"))
    return flows.withColumn("amount", left)


def cohort_cashflows(flows: DataFrame, as_of, keys=("cohort",)) -> DataFrame:
    """Net daily flows per cohort (or `keys`) from `cash_flows`, what remains of the book at the reference date.

    `t0` is the cohort's first origination.  Disbursements land at their day less
    `t0`, payments on or after `t0` at `max(1, pay_date - t0)` and the remaining
    book at `max(1, as_of - t0)`.
    """
    dated = flows.where(F.col("cohort").isNotNull()).withColumns({
        "t0": F.min("first_day").over(Window.partitionBy("cohort")),
        "day": F.when(F.col("kind") == REST, as_date(as_of)).otherwise(F.col("day"))})
    days = F.datediff(F.col("day"), F.col("t0"))
    offset = F.when(F.col("kind") == OUT, days).otherwise(F.greatest(F.lit(1), days))
    return (dated.where((F.col("kind") != IN) | (F.col("day") >= F.col("t0")))
            .groupBy(*keys, offset.alias("offset")).agg(F.sum("amount").alias("amount")))


def grouped_xirr(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Annual XIRR per group of a (keys, offset, amount) flow table, with a status."""
    arr = flows.groupBy(*keys).agg(F.collect_list(F.struct(F.col("offset").cast("int").alias("offset"),
                                                           F.col("amount").cast("double").alias("amount"))).alias("fl"))
    return with_xirr(arr, "fl", "rate", "status").drop("fl")


def _cohort_xirr(flows: DataFrame, as_of, keys=("cohort",)) -> DataFrame:
    x = grouped_xirr(cohort_cashflows(flows, as_of, keys), list(keys))
    return x.select(*keys, (F.col("rate") * 100.0).alias("xirr_pct"), "status")


def cohort_xirr(portfolio: DataFrame, as_of, haircuts: DataFrame | None = None) -> DataFrame:
    """Annual yield per cohort in percent, with the terminal value after haircuts."""
    return _cohort_xirr(after_haircut(cash_flows(portfolio), haircuts), as_of)


def cohort_xirr_provisioned(portfolio: DataFrame, as_of, provisions: DataFrame | None = None) -> DataFrame:
    """Annual yield per cohort in percent, with the terminal value after provisions."""
    return _cohort_xirr(after_provision(cash_flows(portfolio), provisions), as_of)


def haircut_stress_xirr(portfolio: DataFrame, as_of, scenarios=(0.0, 10.0, 25.0, 50.0)) -> DataFrame:
    """Cohort yields under uniform haircuts of the terminal value, one row per cohort and scenario."""
    each = cash_flows(portfolio).select("*", F.explode(F.array(*[F.lit(float(s)) for s in scenarios])).alias("haircut_pct"))
    return _cohort_xirr(_reduced(each, F.col("haircut_pct")), as_of, ("cohort", "haircut_pct"))


def contract_xirr(portfolio: DataFrame, as_of) -> DataFrame:
    """Annual yield of every contract from disbursement, payments and discounted remaining balance.

    `o` is the origination of the contract's first row; payments on or after
    `o` land at `max(1, pay_date - o)`, the summed residual value at
    `max(1, as_of - o)`.
    """
    a = as_date(as_of)
    rows = portfolio.where(F.col("contract_id").isNotNull())
    head = rows.groupBy("contract_id").agg(
        F.min_by(F.struct("orig_date", "disbursed"), "row_seq").alias("f"),
        F.sum("residual_pv").alias("rpv"))
    head = head.select("contract_id", F.col("f.orig_date").alias("o"), F.col("f.disbursed").alias("disbursed"), "rpv")
    pays = (rows.where(F.col("is_paid")).groupBy("contract_id", "pay_date").agg(F.sum("paid").alias("amount")))
    pays = pays.join(head.select("contract_id", "o"), "contract_id").where(F.col("pay_date") >= F.col("o")).select(
        "contract_id", F.greatest(F.lit(1), F.datediff("pay_date", "o")).alias("offset"), "amount")
    out_flow = head.select("contract_id", F.lit(0).alias("offset"), (-F.col("disbursed")).alias("amount"))
    tv = head.select("contract_id", F.greatest(F.lit(1), F.datediff(a, F.col("o"))).alias("offset"),
                     F.col("rpv").alias("amount"))
    flows = (out_flow.unionByName(pays).unionByName(tv).where(F.col("offset").isNotNull())
             .groupBy("contract_id", "offset").agg(F.sum("amount").alias("amount")))
    x = grouped_xirr(flows, ["contract_id"])
    x = x.join(head.select("contract_id", F.trunc("o", "month").alias("cohort")), "contract_id", "right")
    x = x.select("contract_id", "cohort",
                 (F.coalesce(F.col("rate"), F.lit(0.0)) * 100.0).alias("xirr_pct"),
                 F.coalesce(F.col("status"), F.lit("no_flows")).alias("status"))
    return x


def cashflow_matrix(flows: DataFrame, terminal: DataFrame, cohorts) -> DataFrame:
    """Offset x cohort matrix of net flows for every day between the first and last offset, gaps 0.

    A footer row (offset null, `row` = `terminal_value`) repeats each cohort's
    terminal value, which is already inside the body.  `cohorts` (first days of
    months) become columns named `yyyy-MM`.
    """
    labels = [f"{c:%Y-%m}" for c in cohorts]
    span = flows.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("offset"))
    label = F.date_format("cohort", "yyyy-MM").alias("label")
    wide = flows.select("offset", "amount", label).groupBy("offset").pivot("label", labels).agg(F.sum("amount"))
    body = spine.join(wide, "offset", "left").fillna(0.0, subset=labels).withColumn("row", F.lit("flow"))
    foot = (terminal.select("terminal_value", label).groupBy().pivot("label", labels).agg(F.sum("terminal_value"))
            .fillna(0.0, subset=labels).select(F.lit(None).cast("int").alias("offset"), *labels, F.lit("terminal_value").alias("row")))
    return body.select("offset", *labels, "row").unionByName(foot).orderBy(F.col("offset").asc_nulls_last())


def cohort_yield_report(flows: DataFrame, as_of, haircuts: DataFrame | None = None,
                        provisions: DataFrame | None = None) -> DataFrame:
    """Per cohort of `cash_flows`: volumes, both terminal values and both annual yields with their statuses."""
    book = remaining_book(flows)
    out = book.groupBy("cohort").agg(F.sum("face").alias("face_total"), F.sum("acquisition").alias("acquisition_total"))
    for name, terminal, after in (
            ("haircut", terminal_value_haircut(book, haircuts), after_haircut(flows, haircuts)),
            ("provisioned", terminal_value_provisioned(book, provisions), after_provision(flows, provisions))):
        rate = _cohort_xirr(after, as_of)
        out = (out.join(terminal.select("cohort", F.col("terminal_value").alias(f"tv_{name}")), "cohort", "left")
               .join(rate.select("cohort", F.col("xirr_pct").alias(f"xirr_{name}_pct"), F.col("status").alias(f"status_{name}")),
                     "cohort", "left"))
    return out
