"""Stored jobs: per-date replacement, idempotent merge, resumable refresh."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tapewise.operators import curate, feed, returns, waterfall
from tapewise.operators.snapshot import SNAPSHOT_COLUMNS
from tapewise.plans import jobs, reports
from tapewise.plans.run import PortfolioRun
from tapewise.sources.tables import read_table, read_tape


def test_snapshot_replaces_only_its_date(spark, small_dir, tmp_path):
    root = str(tmp_path / "out")
    a = jobs.portfolio_snapshot(spark, small_dir, as_of="2025-06-16", root=root).count()
    jobs.portfolio_snapshot(spark, small_dir, as_of="2025-03-31", root=root)
    jobs.portfolio_snapshot(spark, small_dir, as_of="2025-06-16", root=root)
    stored = spark.read.parquet(f"{root}/portfolio_snapshot")
    counts = {r.snapshot_date: r.n for r in stored.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {dt.date(2025, 6, 16): a, dt.date(2025, 3, 31): a}


def test_feed_merge_is_idempotent(spark, small_dir, tmp_path):
    merged = jobs.payment_feed_upsert(spark, small_dir, root=str(tmp_path / "m"))
    latest = feed.payment_feed_latest(spark.read.parquet(f"{small_dir}/payment_feed.parquet"))
    again = feed.payment_feed_upsert(merged, latest)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    assert merged.count() == read_tape(spark, small_dir).count()
    assert spark.read.parquet(str(tmp_path / "m" / "unmatched_feed_events")).count() >= 0


def _copy_tables(spark, tables_dir, target, tape):
    for name in ("holidays", "haircuts", "provisions"):
        read_table(spark, tables_dir, name).write.parquet(f"{target}/{name}.parquet")
    tape.write.parquet(f"{target}/installments.parquet")


def test_refresh_resumes_a_stopped_run_and_rebuilds_for_a_changed_tape(spark, small_dir, tmp_path, monkeypatch):
    root, tables = str(tmp_path / "r"), str(tmp_path / "tables")
    tape = read_tape(spark, small_dir).where("row_seq % 4 = 0")
    _copy_tables(spark, small_dir, tables, tape)
    names = ["portfolio_kpis", "top_debtors", "exposure_by_state"]
    all_reports, built = jobs._tab_reports, []

    def few_reports(run, fails=None):
        def build(name, report):
            if name == fails:
                raise RuntimeError("stopped")
            built.append(name)
            return report()
        reports = all_reports(run)
        return {name: lambda name=name: build(name, reports[name]) for name in names}

    monkeypatch.setattr(jobs, "_tab_reports", lambda run: few_reports(run, fails="top_debtors"))
    with pytest.raises(RuntimeError):
        jobs.risk_report_refresh(spark, tables, root=root)
    monkeypatch.setattr(jobs, "_tab_reports", few_reports)
    first = {r.report: r.path for r in jobs.risk_report_refresh(spark, tables, root=root).collect()}
    assert built == names and list(first) == names

    tape.withColumn("face", F.col("face") * 2).write.mode("append").parquet(f"{tables}/installments.parquet")
    second = {r.report: r.path for r in jobs.risk_report_refresh(spark, tables, root=root).collect()}
    assert built == names * 2
    assert spark.read.parquet(first["portfolio_kpis"]).first() != spark.read.parquet(second["portfolio_kpis"]).first()


def test_feeds_merge_one_after_another(spark, small_dir, tmp_path):
    root, tables = str(tmp_path / "m"), str(tmp_path / "tables")
    read_tape(spark, small_dir).write.parquet(f"{tables}/installments.parquet")
    events = read_table(spark, small_dir, "payment_feed")
    for part in (1, 0):
        events.where(F.col("event_id") % 2 == part).write.mode("overwrite").parquet(f"{tables}/payment_feed.parquet")
        merged = jobs.payment_feed_upsert(spark, tables, root=root)
    want = feed.payment_feed_upsert(read_tape(spark, small_dir), feed.payment_feed_latest(events))
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0


def test_aging_report_writes_matrices(spark, small_dir, tmp_path):
    root = str(tmp_path / "a")
    long = jobs.aging_report(spark, small_dir, root=root)
    m = spark.read.parquet(f"{root}/aging_report/aging_matrix").where(F.col("as_of") == dt.date(2025, 6, 16))
    assert m.count() == long.select("cohort").distinct().count()


def test_curating_a_curated_tape_changes_nothing(spark, odd_dir, tmp_path):
    root, tables = str(tmp_path / "c"), str(tmp_path / "tables")
    once = jobs.curated_tape(spark, odd_dir, root=root)
    left_out = spark.read.parquet(f"{root}/curated_tape/rows").groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in left_out}
    assert counts["copy"] > 0 < counts["superseded"]
    assert sum(counts.values()) == read_tape(spark, odd_dir).count() and counts["kept"] == once.count()
    once.write.parquet(f"{tables}/installments.parquet")
    again = jobs.curated_tape(spark, tables, root=str(tmp_path / "again"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_a_risk_run_replaces_only_its_own_tables(spark, small_dir, tmp_path):
    root = tmp_path / "runs"
    files = lambda: {str(f.relative_to(root)): f.stat().st_mtime_ns for f in root.rglob("*.parquet")}
    jobs.risk_run(spark, small_dir, root=str(root), over_days=60, products=["PAYROLL"])
    first = files()
    other = jobs.risk_run(spark, small_dir, root=str(root), over_days=90, products=[]).count()
    both = files()
    assert first.items() < both.items() and other > 0
    jobs.risk_run(spark, small_dir, root=str(root), over_days=60, products=["PAYROLL"])
    assert not files().items() & first.items() and (both.items() - first.items()) <= files().items()
    trend = spark.read.parquet(*map(str, root.glob("risk_runs/*/roll_trend")))
    assert trend.columns == ["from_date", "to_date", "new_delinquency", "roll_30_60", "roll_60_90", "roll_90_120"]
    assert trend.count() == 12


def test_tapes_without_a_column(spark, small_dir):
    tape = read_tape(spark, small_dir)
    for column in ("contract_id", "due_date", "pay_date", "orig_date", "product"):
        run = PortfolioRun(spark, small_dir, tape=tape.drop(column))
        rows = run.snapshot.select(*SNAPSHOT_COLUMNS, "face")
        assert rows.count() == tape.count()
        if column in ("due_date", "pay_date"):
            assert rows.where("balance != face or over_amount != 0 or contract_bucket != 'current' or is_default").count() == 0
        if column in ("orig_date", "product"):
            assert run.portfolio.count() > 0
    # A column of nulls is not absent: all its rows are one contract, and none has a contract bucket.
    nulls = PortfolioRun(spark, small_dir, tape=tape.withColumn("contract_id", F.lit(None).cast("string"))).snapshot
    assert [r[0] for r in nulls.select("contract_bucket").distinct().collect()] == ["unknown"]


def test_balance_movement_closes_and_chains(spark, odd_dir):
    rows = reports.balance_movement(spark, odd_dir).orderBy("from_date").collect()
    assert len(rows) == 6
    for r in rows:
        assert r["opening"] + r["originated"] - r["collected"] + r["fines"] - r["discounts"] == pytest.approx(r["closing"])
    assert [r["opening"] for r in rows[1:]] == pytest.approx([r["closing"] for r in rows[:-1]])
    assert all(r["lost"] <= r["start_balance"] for r in reports.provision_backtest(spark, odd_dir).collect())


def test_reports_over_cohorts_read_the_tape_at_most_three_times(spark, small_dir, tmp_path):
    run = PortfolioRun(spark, small_dir)
    first_steps = [returns.cash_flows(run.with_terms(run.portfolio)), waterfall.waterfall_totals(run.portfolio)]
    for df in first_steps:
        plan = df._jdf.queryExecution().executedPlan().toString()
        # A subquery is printed wherever it is used, but runs once.
        assert len(set(re.findall(r"FileScan parquet \[[^]]*contract_id[^]]*]|FileScan parquet \[[^]]*product[^]]*]", plan))) <= 3
    # What follows reads only the small tables that these are stored in.
    for job in (jobs.cashflow_matrix, jobs.waterfall_matrix, jobs.cohort_yield_report):
        assert not [f for f in job(spark, small_dir, root=str(tmp_path)).inputFiles() if "installments" in f]


def test_curating_compares_only_rows_that_may_repeat(spark, small_dir, tmp_path):
    jobs.curated_tape(spark, small_dir, root=str(tmp_path))
    compared = spark.read.parquet(f"{tmp_path}/curated_tape/compared").count()
    assert 0 < compared < read_tape(spark, small_dir).count() / 5


def test_installments_are_counted_only_in_contracts_that_may_repeat_one(spark):
    rows = [("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 257), ("C", None), ("C", None), (None, 1), (None, 1), ("D", -1), ("D", -1), ("D", -1)]
    rows += [(f"K{i}", n) for i in range(50) for n in range(200)]
    repeated = curate.repeated_installments(spark.createDataFrame(rows, "contract_id string, installment_no int"))
    assert {tuple(r) for r in repeated.collect()} == {("A", 1), ("D", -1)}
    plan = repeated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [contract_id#") < plan.index("bit_count(")
