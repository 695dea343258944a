"""Reports over a tables folder, one function per report, each `(spark, tables_dir) -> DataFrame`.

They build a `PortfolioRun` at the default reporting date and parameters and
select the report's columns.  Stored jobs that also write their outputs are in
`tapewise.plans.jobs`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import business_days as bd
from tapewise.functions import state
from tapewise.functions.dates import as_date
from tapewise.operators import (aging, approximate, balance, concentration, defaults, enrich, feed, origination, quality,
                                recovery, restated, returns, roll, snapshot, vintage, waterfall)
from tapewise.plans.run import DEFAULT_AS_OF, PortfolioRun
from tapewise.schema import CALENDAR_END, CALENDAR_START
from tapewise.sources import tape_files

# Roll-rate history: months of month-end snapshots before the reporting date.
ROLL_MONTHS = 6
# First month-end of the balance history.
HISTORY_START = "2019-01-31"
# Product of the single-product PAR vintage.
PAR_PRODUCT = "PAYROLL"
# Date whose provisions are tested against what is lost at the reporting date.
BACKTEST_START = "2024-06-16"
# Year-end date at which the tape updated with the payment feed is aged.
FEED_AGING_AS_OF = "2025-12-31"
# Month-ends that the payment feed restates.
RESTATED_MONTH_ENDS = ("2025-10-31", "2025-11-30", "2025-12-31")


def _run(spark: SparkSession, tables_dir: str, **kw) -> PortfolioRun:
    return PortfolioRun(spark, tables_dir, **kw)


def _lines(spark, tables_dir):
    return _run(spark, tables_dir).table("tape_lines")


# --- raw tape files ----------------------------------------------------------------------------

def detect_separator(spark, tables_dir) -> DataFrame:
    return tape_files.detect_separator(_lines(spark, tables_dir))


def normalize_headers(spark, tables_dir) -> DataFrame:
    return tape_files.normalize_headers(_lines(spark, tables_dir)).select(
        "file_name", "position", "raw_name", "upper_name", "name", "kept")


def parse_amounts(spark, tables_dir) -> DataFrame:
    return tape_files.parse_amounts(_lines(spark, tables_dir))


def parse_dates(spark, tables_dir) -> DataFrame:
    return tape_files.parse_dates(_lines(spark, tables_dir))


def parse_installment_no(spark, tables_dir) -> DataFrame:
    return tape_files.parse_installment_no(_lines(spark, tables_dir))


def quarantine_bad_lines(spark, tables_dir) -> DataFrame:
    return tape_files.quarantine_bad_lines(_lines(spark, tables_dir))


def upload_reconciliation(spark, tables_dir) -> DataFrame:
    """Per uploaded file: its lines by what became of them, values lost in loading and the sums loaded."""
    return tape_files.reconciliation(_lines(spark, tables_dir))


# --- validation --------------------------------------------------------------------------------

def tape_quality_report(spark, tables_dir) -> DataFrame:
    return quality.tape_quality_report(_run(spark, tables_dir).tape)


def duplicate_installments(spark, tables_dir) -> DataFrame:
    return quality.duplicate_installments(_run(spark, tables_dir).tape)


# --- calendar and enrichment -------------------------------------------------------------------

def build_business_calendar(spark, tables_dir) -> DataFrame:
    """Every date of the calendar span with its business-day flag and running ordinal."""
    cal = _run(spark, tables_dir).calendar.where(F.col("day") <= F.to_date(F.lit(CALENDAR_END)))
    base = bd.weekdays_before(F.to_date(F.lit(CALENDAR_START)))
    ordinal = bd.weekdays_before(F.col("day")) - F.col("holidays_before") - base
    return cal.select("day", "is_business_day", ordinal.cast("int").alias("ordinal"))


def business_day_terms(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return enrich.business_day_terms(r.tape, r.calendar)


def cohort_and_mob(spark, tables_dir) -> DataFrame:
    return enrich.cohort_and_mob(_run(spark, tables_dir).tape)


def acquisition_value(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return r.with_terms(r.enriched).select("row_seq", "acquisition")


def curve_value(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).enriched.select("row_seq", "curve")


# --- point-in-time state -----------------------------------------------------------------------

def _state(r: PortfolioRun) -> DataFrame:
    return snapshot.with_state(r.enriched, r.as_of)


def installment_state(spark, tables_dir) -> DataFrame:
    return _state(_run(spark, tables_dir)).select("row_seq", "is_paid", "paid_asof", "settled", "balance", "dpd",
                                                  "is_open")


def default_flags(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return snapshot.with_default_flags(_state(r), r.grace_days, r.over_days).select(
        "row_seq", "is_default", "installment_over")


def contagion_flags(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).snapshot.select("row_seq", "contract_over", "is_over", "over_amount")


def installment_bucket(spark, tables_dir) -> DataFrame:
    from tapewise.functions import buckets
    s = _state(_run(spark, tables_dir))
    o = buckets.bucket_ord(F.col("dpd"))
    return s.select("row_seq", buckets.bucket_label(o).alias("bucket"), o.alias("bucket_ord"))


def contract_bucket(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).snapshot.select("row_seq", "worst_dpd", "contract_bucket", "contract_bucket_ord")


def residual_pv(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    rpv = snapshot.residual_pv_column(r.as_of, bd.scalar_ordinal(r.calendar, r.as_of))
    return _state(r).select("row_seq", rpv.alias("residual_pv"))


def filter_options(spark, tables_dir) -> DataFrame:
    return snapshot.filter_options(_run(spark, tables_dir).tape)


def filter_portfolio(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).portfolio.select("row_seq", "cohort", "product", "balance", "over_amount",
                                                    "contract_bucket")


# --- contract history --------------------------------------------------------------------------

def _roll_run(spark, tables_dir):
    r = _run(spark, tables_dir)
    dates = roll.roll_dates(r.as_of, ROLL_MONTHS)
    return r, dates, roll.contract_snapshots(r.portfolio, dates)


def contract_snapshots(spark, tables_dir) -> DataFrame:
    _, _, snaps = _roll_run(spark, tables_dir)
    return snaps.select("snapshot_date", "contract_id", "max_dpd", "balance", "bucket")


def balance_history(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    a = roll._to_date(r.as_of)
    last_me = a.replace(day=1) - _dt.timedelta(days=1)
    dates = roll.month_ends(HISTORY_START, last_me) + [a]
    return roll.balance_history(roll.contract_snapshots(r.portfolio, dates))


def roll_transitions(spark, tables_dir) -> DataFrame:
    _, dates, snaps = _roll_run(spark, tables_dir)
    return roll.roll_transitions(snaps, dates)


def roll_trend(spark, tables_dir) -> DataFrame:
    return roll.roll_trend(roll_transitions(spark, tables_dir))


def roll_matrix_latest(spark, tables_dir) -> DataFrame:
    return roll.roll_matrix_latest(roll_transitions(spark, tables_dir))


def cure_rates(spark, tables_dir) -> DataFrame:
    return roll.cure_rates(roll_transitions(spark, tables_dir))


def markov_roll_forecast(spark, tables_dir) -> DataFrame:
    r, dates, snaps = _roll_run(spark, tables_dir)
    start = snaps.where(F.col("snapshot_date") == as_date(r.as_of)).select("bucket", "balance")
    return roll.markov_roll_forecast(roll.roll_transitions(snaps, dates), start)


def balance_movement(spark, tables_dir) -> DataFrame:
    """How the open balance moved between the month-ends of the roll-rate history."""
    r = _run(spark, tables_dir)
    return balance.balance_movement(r.portfolio, roll.roll_dates(r.as_of, ROLL_MONTHS))


def provision_backtest(spark, tables_dir) -> DataFrame:
    """What each bucket's balance of a year before the reporting date has lost since."""
    r = _run(spark, tables_dir)
    rows = balance.with_both_dates(r.enriched, BACKTEST_START, r.as_of, r.over_days)
    return balance.provision_backtest(snapshot.filter_portfolio(rows, source=r.tape), BACKTEST_START, r.table("provisions"))


def cash_forecast(spark, tables_dir) -> DataFrame:
    """Money due in each coming month, as scheduled and after provisions."""
    r = _run(spark, tables_dir)
    return balance.cash_forecast(r.portfolio, r.as_of, r.table("provisions"))


# --- origination -------------------------------------------------------------------------------

def originated_volume(spark, tables_dir) -> DataFrame:
    return origination.originated_volume(_run(spark, tables_dir).portfolio)


def cohort_volumes(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return origination.cohort_volumes(r.with_terms(r.portfolio))


def origination_summary(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return origination.origination_summary(r.with_terms(r.portfolio))


# --- yield -------------------------------------------------------------------------------------

def terminal_value_haircut(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.terminal_value_haircut(r.portfolio, r.table("haircuts"))


def terminal_value_provisioned(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.terminal_value_provisioned(r.portfolio, r.table("provisions"))


def provision_audit(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.provision_audit(r.portfolio, r.table("provisions"))


def cohort_cashflows(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.cohort_cashflows(returns.after_haircut(returns.cash_flows(r.portfolio), r.table("haircuts")), r.as_of)


def cohort_xirr(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.cohort_xirr(r.portfolio, r.as_of, r.table("haircuts"))


def cohort_xirr_provisioned(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.cohort_xirr_provisioned(r.portfolio, r.as_of, r.table("provisions"))


def contract_xirr(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.contract_xirr(r.portfolio, r.as_of)


def haircut_stress_xirr(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.haircut_stress_xirr(r.portfolio, r.as_of)


def cohort_yield(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return returns.cohort_yield_report(returns.cash_flows(r.with_terms(r.portfolio)), r.as_of, r.table("haircuts"), r.table("provisions"))


# --- early default and loss --------------------------------------------------------------------

def first_payment_default(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.payment_default(r.portfolio, r.as_of, 1, "installment")


def payment_default_contract(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.payment_default(r.portfolio, r.as_of, 1, "contract")


def early_default_rates(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.early_default_rates(r.portfolio, r.as_of, "installment")


def early_default_rates_contract(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.early_default_rates(r.portfolio, r.as_of, "contract")


def over_loss_matured(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.over_loss_matured(r.portfolio, r.as_of, r.over_days)


def over_loss_diluted(spark, tables_dir) -> DataFrame:
    return defaults.over_loss_diluted(_run(spark, tables_dir).portfolio)


def default_vs_loss(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return defaults.default_vs_loss(r.portfolio, r.as_of, r.over_days)


def recovery_after_default(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return recovery.recovery_after_default(r.portfolio, r.as_of, r.over_days)


def discount_and_fines(spark, tables_dir) -> DataFrame:
    return defaults.discount_and_fines(_run(spark, tables_dir).portfolio)


def prepayment_by_cohort(spark, tables_dir) -> DataFrame:
    return defaults.prepayment_by_cohort(_run(spark, tables_dir).portfolio)


# --- vintage curves ----------------------------------------------------------------------------

def collection_curve(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return vintage.collection_curve(r.portfolio, r.as_of)


def collection_projection(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return vintage.collection_projection(r.portfolio, r.as_of)


def par_vintage(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return vintage.par_vintage(r.portfolio, r.as_of, r.over_days)


def par_vintage_by_product(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return vintage.par_vintage(r.portfolio_with(products=[PAR_PRODUCT]), r.as_of, r.over_days)


def balance_vintage(spark, tables_dir) -> DataFrame:
    r = _run(spark, tables_dir)
    return vintage.balance_vintage(r.portfolio, r.as_of)


# --- aging and waterfall -----------------------------------------------------------------------

def aging_by_cohort(spark, tables_dir) -> DataFrame:
    return aging.aging_by_cohort(_run(spark, tables_dir).portfolio, "contract")


def aging_by_cohort_installment(spark, tables_dir) -> DataFrame:
    return aging.aging_by_cohort(_run(spark, tables_dir).portfolio, "installment")


def aging_matrix(spark, tables_dir) -> DataFrame:
    return aging.aging_matrix(aging_by_cohort(spark, tables_dir))


def aging_share_matrix(spark, tables_dir) -> DataFrame:
    return aging.aging_share_matrix(aging_matrix(spark, tables_dir))


def payment_components(spark, tables_dir) -> DataFrame:
    return waterfall.payment_components(_run(spark, tables_dir).portfolio)


def payment_waterfall(spark, tables_dir) -> DataFrame:
    return waterfall.payment_waterfall(payment_components(spark, tables_dir))


# --- concentration -----------------------------------------------------------------------------

def portfolio_kpis(spark, tables_dir) -> DataFrame:
    return concentration.portfolio_kpis(_run(spark, tables_dir).portfolio)


def exposure_by_sector(spark, tables_dir) -> DataFrame:
    return concentration.exposure_by(_run(spark, tables_dir).portfolio, "sector")


def exposure_by_rating(spark, tables_dir) -> DataFrame:
    return concentration.exposure_by(_run(spark, tables_dir).portfolio, "rating")


def exposure_by_state(spark, tables_dir) -> DataFrame:
    return concentration.exposure_by(_run(spark, tables_dir).portfolio, "state")


def top_debtors(spark, tables_dir) -> DataFrame:
    return concentration.top_debtors(_run(spark, tables_dir).portfolio)


def delinquency_by_product(spark, tables_dir) -> DataFrame:
    return concentration.delinquency_by_product(_run(spark, tables_dir).portfolio)


def client_exposure(spark, tables_dir) -> DataFrame:
    return concentration.client_exposure(_run(spark, tables_dir).portfolio)


def approx_distinct_clients(spark, tables_dir) -> DataFrame:
    return approximate.approx_distinct_clients(_run(spark, tables_dir).tape)


def approx_balance_quantiles(spark, tables_dir) -> DataFrame:
    return approximate.approx_balance_quantiles(_run(spark, tables_dir).portfolio)


def approx_top_debtors(spark, tables_dir) -> DataFrame:
    return approximate.approx_top_debtors(_run(spark, tables_dir).tape)


# --- payment feed ------------------------------------------------------------------------------

def payment_feed_dedup(spark, tables_dir) -> DataFrame:
    return feed.payment_feed_dedup(_run(spark, tables_dir).table("payment_feed"))


def payment_feed_latest(spark, tables_dir) -> DataFrame:
    return feed.payment_feed_latest(_run(spark, tables_dir).table("payment_feed"))


def payment_feed_merged(spark, tables_dir) -> DataFrame:
    """The tape with the feed's latest payment state merged in (not stored)."""
    r = _run(spark, tables_dir)
    return feed.payment_feed_upsert(r.tape, feed.payment_feed_latest(r.table("payment_feed")))


def late_feed_events(spark, tables_dir) -> DataFrame:
    return feed.late_feed_events(_run(spark, tables_dir).table("payment_feed"))


def aging_after_feed(spark, tables_dir) -> DataFrame:
    """Aging by cohort and contract bucket at year end on the tape updated with the feed."""
    r = _run(spark, tables_dir)
    rows = enrich.enrich(payment_feed_merged(spark, tables_dir), r.calendar, terms=False)
    at = state.state_columns(as_date(FEED_AGING_AS_OF))
    return aging.aging_by_cohort_of_rows(rows.select(
        "contract_id", "cohort", at["balance"].alias("balance"), at["dpd"].alias("dpd"), snapshot.selection(r.tape).alias("selected")))


def restated_month_ends(spark, tables_dir, month_ends=RESTATED_MONTH_ENDS) -> DataFrame:
    """Arrears at `month_ends` as reported at the time and as known since."""
    r = _run(spark, tables_dir)
    return restated.restated_month_ends(r.tape, r.table("payment_feed"), r.calendar, month_ends)


def default_probability_model(spark, tables_dir) -> DataFrame:
    """Per-contract probability of reaching over-90 status, from a model fit on most contracts."""
    from tapewise.operators import model
    r = _run(spark, tables_dir)
    # The model sums up whole contracts itself, so their flags need not be joined to each row first.
    rows = snapshot.with_default_flags(_state(r), r.grace_days, r.over_days).withColumns({
        "contract_over": F.col("installment_over"), "snapshot_date": as_date(r.as_of), "selected": snapshot.selection(r.tape)})
    return model.default_probability_model(rows)
