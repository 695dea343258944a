"""Variants of the worked tape that exercise filters, nulls, restatements and dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapewise.functions.business_days import business_calendar
from tapewise.operators import aging, concentration, enrich, origination, returns, roll, snapshot, vintage
from tapewise.schema import TAPE_SCHEMA
from tapewise.sources.tables import read_table
from tests.test_worked_tape import AS_OF, D, ROWS


def _tape(spark, rows):
    return spark.createDataFrame([
        (r[0], r[1], r[2], D(r[3]), D(r[4]) if r[4] else None, D(r[5]) if r[5] else None, r[6], r[7], r[8], r[9], 0.0,
         r[10], r[11], None, None, None) for r in rows], TAPE_SCHEMA)


def _with(rows, row_seq, **changes):
    names = ["row_seq", "contract_id", "installment_no", "orig_date", "due_date", "pay_date", "face", "paid", "rate",
             "disbursed", "product", "client_id"]
    out = []
    for r in rows:
        r = list(r)
        if r[0] == row_seq:
            for k, v in changes.items():
                r[names.index(k)] = v
        out.append(tuple(r))
    return out


@pytest.fixture(scope="module")
def cal(spark, small_dir):
    return business_calendar(read_table(spark, small_dir, "holidays")).cache()


def _snap(spark, cal, rows, as_of=AS_OF):
    tape = _tape(spark, rows)
    return tape, snapshot.snapshot(enrich.enrich(tape, cal), cal, as_of)


def test_filter_after_contagion(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 2, product="Z"))
    p = snapshot.filter_portfolio(snap, products=["X"], source=tape)
    row3 = p.where("row_seq = 3").first()
    assert row3.over_amount == 100
    par = vintage.par_vintage(p, AS_OF).where(F.col("cohort") == dt.date(2024, 1, 1))
    assert all(r.at_risk == 0 for r in par.collect())


def test_null_product_default_and_empty_selection(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 8, product=None))
    assert snapshot.filter_portfolio(snap, source=tape).where("row_seq = 8").count() == 0
    assert snapshot.filter_portfolio(snap, products=[], source=tape).where("row_seq = 8").count() == 1


def test_zero_face_ages_contract_only_in_snapshot(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 2, face=0.0))
    assert snap.where("row_seq = 1").first().contract_bucket == "d91_120"
    snaps = roll.contract_snapshots(snapshot.filter_portfolio(snap, source=tape), [AS_OF])
    assert snaps.where("contract_id = 'A'").first().bucket == "current"


def test_null_due_date(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 8, due_date=None))
    r = snap.where("row_seq = 8").first()
    assert (r.bucket, r.contract_bucket) == ("unknown", "unknown")
    p = snapshot.filter_portfolio(snap, source=tape)
    audit = returns.provision_audit(p).where(F.col("contract_bucket") == "unknown").first()
    assert (audit.provision_pct, audit.recovery) == (100.0, 0.0)
    feb = aging.aging_matrix(aging.aging_by_cohort(p)).where(F.col("cohort") == dt.date(2024, 2, 1)).first()
    assert feb.total == pytest.approx(60)
    assert vintage.par_vintage(p, AS_OF).where(F.col("cohort") == dt.date(2024, 2, 1)).agg(
        F.max("face_total")).first()[0] == 200
    dates = roll.roll_dates(AS_OF, 6)
    assert roll.contract_snapshots(p, dates).where("contract_id = 'D'").count() == 0


def test_null_client_counts_in_exposure_only(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 8, client_id=None))
    k = concentration.portfolio_kpis(snapshot.filter_portfolio(snap, source=tape)).first()
    assert (k.total_exposure, k.clients) == (310, 2)


def test_restated_disbursement(spark, cal):
    tape, snap = _snap(spark, cal, _with(ROWS, 2, disbursed=300.0))
    p = snapshot.filter_portfolio(snap, source=tape)
    assert origination.originated_volume(p).first().originated == 875
    jan = origination.origination_summary(p).where(F.col("cohort") == dt.date(2024, 1, 1)).first()
    assert jan.avg_ticket == pytest.approx((300 + 380) / 2)


def test_reference_date_before_later_originations(spark, cal):
    tape, snap = _snap(spark, cal, ROWS, as_of="2024-01-31")
    feb = snap.where(F.col("cohort") == dt.date(2024, 2, 1)).collect()
    assert all(r.bucket == "current" and r.balance == r.face for r in feb)
    p = snapshot.filter_portfolio(snap, source=tape)
    assert vintage.collection_curve(p, "2024-01-31").where(F.col("cohort") == dt.date(2024, 2, 1)).count() == 0
    assert vintage.par_vintage(p, "2024-01-31").where(F.col("cohort") == dt.date(2024, 2, 1)).count() == 0


def test_empty_tape(spark, cal):
    tape, snap = _snap(spark, cal, [])
    p = snapshot.filter_portfolio(snap, source=tape)
    v = origination.originated_volume(p).first()
    assert (v.originated, v.contracts) == (0, 0)
    k = concentration.portfolio_kpis(p).first()
    assert (k.total_exposure, k.clients, k.per_client, k.top10_pct) == (0, 0, 0, 0)
    assert vintage.par_vintage(p, AS_OF).count() == 0
