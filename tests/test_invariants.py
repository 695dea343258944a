"""Laws the reports obey, approximate-report error bounds and plan shape."""

import pytest
from pyspark.sql import functions as F

from tapewise.plans import reports
from tapewise.plans.run import PortfolioRun


def test_shares_and_balances(spark, small_dir):
    a = reports.aging_by_cohort(spark, small_dir)
    sums = a.groupBy("cohort").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-6 or abs(r.s) < 1e-9 for r in sums)
    st = reports.installment_state(spark, small_dir)
    assert st.where(F.col("balance") < 0).count() == 0
    inst = reports.aging_by_cohort_installment(spark, small_dir)
    c = {r.cohort: r.b for r in a.groupBy("cohort").agg(F.sum("balance").alias("b")).collect()}
    i = {r.cohort: r.b for r in inst.groupBy("cohort").agg(F.sum("balance").alias("b")).collect()}
    assert c.keys() == i.keys() and all(abs(c[k] - i[k]) < 1e-6 for k in c)


def test_roll_shares(spark, small_dir):
    tr = reports.roll_transitions(spark, small_dir)
    g = tr.groupBy("from_date", "from_bucket").agg(F.sum("pct").alias("s"), F.sum("amount").alias("a")).collect()
    assert all(abs(r.s - 100) < 1e-6 for r in g if r.a > 0)


def test_markov_conserves_balance(spark, small_dir):
    m = reports.markov_roll_forecast(spark, small_dir)
    steps = m.groupBy("step").agg(F.sum("balance").alias("b")).collect()
    start = reports.contract_snapshots(spark, small_dir).where(F.col("snapshot_date") == "2025-06-16") \
        .agg(F.sum("balance")).first()[0]
    assert len(steps) == 12 and all(abs(r.b - start) < 1e-6 * max(1, start) for r in steps)


def test_provision_audit_matches_terminal_value(spark, small_dir):
    audit = reports.provision_audit(spark, small_dir).groupBy("cohort").agg(F.sum("recovery").alias("r"))
    tv = {r.cohort: r.terminal_value for r in reports.terminal_value_provisioned(spark, small_dir).collect()}
    assert all(abs(r.r - tv[r.cohort]) < 1e-6 for r in audit.collect())


def test_xirr_npv_is_zero_when_ok(spark, small_dir):
    flows = reports.cohort_cashflows(spark, small_dir)
    x = {r.cohort: r for r in reports.cohort_xirr(spark, small_dir).collect()}
    per = {}
    for r in flows.collect():
        per.setdefault(r.cohort, []).append((r.offset, r.amount))
    for cohort, fl in per.items():
        if x[cohort].status == "ok":
            rate = x[cohort].xirr_pct / 100
            scale = max(abs(a) for _, a in fl)
            assert abs(sum(a / (1 + rate) ** (o / 365) for o, a in fl)) < 1e-6 * scale


def test_partition_count_does_not_change_results(spark, small_dir):
    a = sorted(reports.par_vintage(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(reports.par_vintage(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b) and all(x.cohort == y.cohort and abs(x.at_risk - y.at_risk) < 1e-6 for x, y in zip(a, b))


def test_approximate_reports_within_bounds(spark, small_dir):
    tape = PortfolioRun(spark, small_dir).tape
    exact = {r.cohort: r.n for r in tape.where(F.col("orig_date").isNotNull())
             .groupBy(F.trunc("orig_date", "month").alias("cohort")).agg(F.count_distinct("client_id").alias("n"))
             .collect()}
    approx = {r.cohort: r.clients_approx for r in reports.approx_distinct_clients(spark, small_dir).collect()}
    assert all(abs(approx[k] - n) <= max(0.05 * n, 50) for k, n in exact.items())
    total = tape.count()
    counts = {r.client_id: r.n for r in tape.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.client_id: r.rows_approx for r in reports.approx_top_debtors(spark, small_dir).collect()}
    assert all(c in got for c, n in counts.items() if n > 0.01 * total)
    assert all(counts[c] >= 0.005 * total and abs(v - counts[c]) <= 0.001 * total for c, v in got.items())
    q = {r.quantile: r.value for r in reports.approx_balance_quantiles(spark, small_dir).collect()}
    bals = sorted(r.b for r in PortfolioRun(spark, small_dir).portfolio.where(F.col("contract_id").isNotNull())
                  .groupBy("contract_id").agg(F.sum("balance").alias("b")).collect() if r.b > 0.01)
    n = len(bals)
    for qq, v in q.items():
        ranks = [i for i, b in enumerate(bals, start=1) if b == v]
        assert ranks and min(abs(r - qq * n) for r in ranks) <= 0.01 * n + 1


def test_model_ranks_held_out_contracts(spark, small_dir):
    from tapewise.operators.model import holdout_auc
    scored = reports.default_probability_model(spark, small_dir).cache()
    assert scored.count() == PortfolioRun(spark, small_dir).portfolio.where(F.col("contract_id").isNotNull()) \
        .select("contract_id").distinct().count()
    assert holdout_auc(scored) > 0.55


def test_default_labels_count_late_payments_and_leave_young_contracts_out(spark):
    from tapewise.operators.model import contract_features
    rows = [("paid late", "2024-01-10", "2024-06-01"), ("paid on time", "2024-01-10", "2024-01-10"),
            ("young", "2025-06-01", None)]
    snap = spark.createDataFrame(rows, "contract_id string, due string, pay string").selectExpr(
        "contract_id", "date(due) due_date", "date(pay) pay_date", "pay is not null is_paid", "false contract_over",
        "date('2025-06-16') snapshot_date", "1L row_seq", "0.02D rate", "100D disbursed", "date('2023-12-01') orig_date",
        "'A' product", "'A' rating", "'SP' state", "'x' sector")
    labels = {r.contract_id: r.label for r in contract_features(snap).collect()}
    assert labels == {"paid late": 1, "paid on time": 0, "young": None}


def test_a_late_installment_outside_the_portfolio_counts_for_its_contract(spark):
    from tapewise.operators.model import contract_features
    rows = [(1, "A", False, True), (2, "A", True, False), (3, "B", False, True), (4, "C", True, False)]
    whole = spark.createDataFrame(rows, "row_seq long, contract_id string, contract_over boolean, selected boolean").selectExpr(
        "*", "date('2024-01-10') due_date", "date(null) pay_date", "false is_paid", "date('2025-06-16') snapshot_date", "0.02D rate",
        "100D disbursed", "date('2023-12-01') orig_date", "'A' product", "'A' rating", "'SP' state", "'x' sector")
    assert {(r.contract_id, r.label, r.n_installments) for r in contract_features(whole).collect()} == {("A", 1, 1), ("B", 0, 1)}


def test_a_bucket_is_told_by_looking_at_the_delay_once_for_each_bound():
    from tapewise.functions import buckets
    assert str(buckets.bucket(F.col("delay"))).count("delay") <= 10


def test_plans_stay_on_the_jvm_and_prune_columns(spark, small_dir):
    for name in ["aging_by_cohort", "par_vintage", "cohort_xirr", "roll_transitions", "ingest_tape_files"]:
        fn = getattr(reports, name, None)
        if fn is None:
            continue
        plan = fn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = reports.exposure_by_state(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas and all(c not in s for s in schemas for c in ("sector", "rating", "client_id"))


def test_first_row_semantics_ignore_physical_order(spark, small_dir):
    from tapewise.operators import origination, returns
    base = PortfolioRun(spark, small_dir)
    shuffled_tape = base.tape.orderBy(F.xxhash64("row_seq")).repartition(5)
    other = PortfolioRun(spark, small_dir, tape=shuffled_tape)
    a = origination.originated_volume(base.portfolio).first()
    b = origination.originated_volume(other.portfolio).first()
    assert (a.originated, a.contracts) == (pytest.approx(b.originated), b.contracts)
    fa = sorted(returns.cohort_cashflows(returns.cash_flows(base.portfolio), base.as_of)
                .collect())
    fb = sorted(returns.cohort_cashflows(returns.cash_flows(other.portfolio), other.as_of)
                .collect())
    assert len(fa) == len(fb)
    assert all(x.cohort == y.cohort and x.offset == y.offset and x.amount == pytest.approx(y.amount) for x, y in zip(fa, fb))
