"""Every report with a reference query equals it, on the small tables and on tables with odd rows."""

import pytest

from tapewise.operators.reference_sql import REFERENCE_SQL
from tapewise.plans import jobs, reports, tape_store
from tests.compare import diff, duckdb_views, rows_of_duckdb, rows_of_spark

STORED = {"payment_feed_upsert": jobs.payment_feed_upsert, "unmatched_feed_events": jobs.unmatched_feed_events,
          "ingest_tape_files": jobs.ingest_tape_files, "curated_tape": jobs.curated_tape,
          "consumer_risk_run": jobs.consumer_risk_run, "consumer_yield_run": jobs.consumer_yield_run,
          "cohort_yield_report": jobs.cohort_yield_report, "stored_tape_daily_update": tape_store.daily_update}

# Reports most exposed to nulls, repeated rows and repeated keys.
ODD_CHECKED = [
    "installment_state", "contagion_flags", "contract_bucket", "residual_pv", "filter_portfolio", "aging_by_cohort",
    "originated_volume", "origination_summary", "payment_default_contract", "default_vs_loss", "cohort_cashflows",
    "portfolio_kpis", "top_debtors", "client_exposure", "contract_snapshots", "roll_transitions", "collection_curve",
    "par_vintage", "tape_quality_report", "duplicate_installments", "payment_feed_latest", "payment_feed_upsert",
    "unmatched_feed_events", "acquisition_value", "balance_history", "cohort_xirr", "contract_xirr",
    "ingest_tape_files", "delinquency_by_product", "aging_after_feed", "balance_movement", "provision_backtest",
    "cash_forecast", "upload_reconciliation", "curated_tape", "consumer_risk_run", "parse_dates", "cohort_yield_report", "consumer_yield_run",
    "haircut_stress_xirr", "recovery_after_default", "collection_projection", "restated_month_ends",
]


def _check(spark, tables_dir, name):
    fn = STORED.get(name) or getattr(reports, name)
    cols, got = rows_of_spark(fn(spark, tables_dir))
    want = rows_of_duckdb(duckdb_views(tables_dir), REFERENCE_SQL[name], cols)
    problems = diff(got, want, cols)
    assert not problems, f"{name}: " + "; ".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", ["detect_separator", "normalize_headers", "quarantine_bad_lines"])
def test_mixed_dialect_files(spark, data_root, name):
    """The largest folder holds tape files in several dialects (separators, header case, aliases, BOM)."""
    import os
    _check(spark, os.path.join(data_root, "sf0.1"), name)
