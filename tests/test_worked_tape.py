"""A hand-worked eight-row tape whose states and report values are known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapewise.functions.business_days import business_calendar
from tapewise.operators import (aging, concentration, defaults, enrich, origination, returns, roll, snapshot, vintage,
                                waterfall)
from tapewise.schema import TAPE_SCHEMA
from tapewise.sources.tables import read_table

AS_OF = "2024-06-30"
D = dt.date.fromisoformat
ROWS = [
    (1, "A", 1, "2024-01-10", "2024-02-10", "2024-02-10", 100.0, 100.0, 0.0, 270.0, "X", "c1"),
    (2, "A", 2, "2024-01-10", "2024-03-10", None, 100.0, 0.0, 0.0, 270.0, "X", "c1"),
    (3, "A", 3, "2024-01-10", "2024-07-10", None, 100.0, 0.0, 0.0, 270.0, "X", "c1"),
    (4, "B", 1, "2024-01-15", "2024-02-15", "2024-03-01", 200.0, 210.0, 0.02, 380.0, "Y", "c2"),
    (5, "B", 2, "2024-01-15", "2024-04-15", "2024-03-15", 200.0, 197.0, 0.02, 380.0, "Y", "c2"),
    (6, "C", 1, "2024-02-01", "2024-04-01", "2024-04-01", 100.0, 40.0, 0.0, 180.0, "X", "c1"),
    (7, "C", 2, "2024-02-01", "2024-05-01", "2024-05-01", 100.0, 99.97, 0.0, 180.0, "X", "c1"),
    (8, "D", 1, "2024-02-20", "2024-06-15", "2024-07-05", 50.0, 50.0, 0.0, 45.0, "Y", "c3"),
]
JAN, FEB = D("2024-01-01"), D("2024-02-01")


@pytest.fixture(scope="module")
def base(spark, small_dir):
    rows = [(r[0], r[1], r[2], D(r[3]), D(r[4]), D(r[5]) if r[5] else None, r[6], r[7], r[8], r[9], 0.0, r[10],
             r[11], None, None, None) for r in ROWS]
    tape = spark.createDataFrame(rows, TAPE_SCHEMA)
    cal = business_calendar(read_table(spark, small_dir, "holidays"))
    snap = snapshot.snapshot(enrich.enrich(tape, cal), cal, AS_OF)
    return tape, cal, snapshot.filter_portfolio(snap, source=tape).cache()


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_row_states(base):
    _, _, p = base
    got = by(p, "row_seq")
    expected = {1: (True, 0, 0, False, 0), 2: (False, 100, 112, True, 100), 3: (False, 100, -10, False, 100),
                4: (True, 0, 0, False, 0), 5: (True, 0, 0, False, 0), 6: (False, 60, 90, True, 0),
                7: (True, 0, 0, False, 0), 8: (False, 50, 15, False, 0)}
    for k, (st, bal, dpd, dflt, over) in expected.items():
        r = got[k]
        assert (r.settled, r.balance, r.dpd, r.is_default, r.over_amount) == pytest.approx((st, bal, dpd, dflt, over))
    assert got[5].curve == pytest.approx(196.2634, abs=1e-4)


def test_early_default(base):
    _, _, p = base
    inst = by(defaults.early_default_rates(p, AS_OF), "cohort")
    assert (inst[JAN].fpd_pct, inst[JAN].spd_pct, inst[JAN].tdp_pct) == pytest.approx((0, 100 / 3, None))
    assert (inst[FEB].fpd_pct, inst[FEB].spd_pct, inst[FEB].tdp_pct) == pytest.approx((40, 0, None))
    con = by(defaults.early_default_rates(p, AS_OF, "contract"), "cohort")
    assert (con[JAN].fpd_pct, con[JAN].spd_pct) == pytest.approx((0, 300 / 7))
    assert (con[FEB].fpd_pct, con[FEB].spd_pct) == pytest.approx((80, 0))


def test_losses(base):
    _, _, p = base
    mat = by(defaults.over_loss_matured(p, AS_OF), "cohort")
    dil = by(defaults.over_loss_diluted(p), "cohort")
    assert (mat[JAN].over, mat[JAN].face_total, dil[JAN].over, dil[JAN].face_total) == (100, 400, 200, 700)
    assert (mat[FEB].over, mat[FEB].face_total, dil[FEB].over, dil[FEB].face_total) == (0, 100, 0, 250)


def test_collection_curve(base):
    _, _, p = base
    got = {(r.cohort, r.mob): r.pct for r in vintage.collection_curve(p, AS_OF).collect()}
    assert got[(JAN, 1)] == pytest.approx(100 / 3, abs=1e-4)
    for m in range(2, 6):
        assert got[(JAN, m)] == pytest.approx(84.5, abs=1e-4)
    assert got[(FEB, 2)] == pytest.approx(40)
    assert got[(FEB, 3)] == pytest.approx(69.985)
    assert got[(FEB, 4)] == pytest.approx(55.988)


def test_par_vintage(base):
    _, _, p = base
    got = {(r.cohort, r.mob): r.pct for r in vintage.par_vintage(p, AS_OF).collect()}
    assert [got[(JAN, m)] for m in range(5)] == [0] * 5
    assert got[(JAN, 5)] == pytest.approx(28.5714, abs=1e-4)
    assert [got[(FEB, m)] for m in range(5)] == [0] * 5


def test_terminal_values_and_flows(base):
    _, _, p = base
    tv = by(returns.terminal_value_haircut(p), "cohort")
    tvp = by(returns.terminal_value_provisioned(p), "cohort")
    assert (tv[JAN].terminal_value, tvp[JAN].terminal_value) == pytest.approx((200, 100))
    assert (tv[FEB].terminal_value, tvp[FEB].terminal_value) == pytest.approx((110, 89.5))
    flows = returns.cohort_cashflows(returns.cash_flows(p), AS_OF).where(F.col("cohort") == JAN)
    assert {r.offset: r.amount for r in flows.collect()} == pytest.approx(
        {0: -270, 5: -380, 31: 100, 51: 210, 65: 197, 172: 200})


def test_waterfall_totals(base):
    _, _, p = base
    comp = waterfall.payment_components(p)
    tot = {r.cohort: r.s for r in comp.groupBy("cohort").agg(F.sum("amount").alias("s")).collect()}
    assert tot[JAN] == pytest.approx(707) and tot[FEB] == pytest.approx(249.97)


def test_volume_and_exposure(base):
    _, _, p = base
    assert origination.originated_volume(p).first().originated == 875
    k = concentration.portfolio_kpis(p).first()
    assert (k.total_exposure, k.clients) == (310, 3)


def test_roll(base):
    _, _, p = base
    dates = roll.roll_dates(AS_OF, 6)
    tr = roll.roll_transitions(roll.contract_snapshots(p, dates), dates)
    got = {(r.from_date, r.from_bucket, r.to_bucket): r.amount for r in tr.collect()}
    feb, mar, may, jun = D("2024-02-29"), D("2024-03-31"), D("2024-05-31"), D("2024-06-30")
    assert got[(feb, "current", "current")] == 250 and got[(feb, "current", "d1_30")] == 200
    assert got[(feb, "d1_30", "closed")] == 400
    assert got[(may, "current", "d1_30")] == 50
    assert got[(may, "d31_60", "d61_90")] == 60
    assert got[(may, "d61_90", "d91_120")] == 200
    assert {r.to_date for r in tr.where(F.col("from_date") == may).collect()} == {jun}


def test_aging_views_sum_to_exposure(base):
    _, _, p = base
    for view in ("contract", "installment"):
        a = aging.aging_by_cohort(p, view)
        assert a.agg(F.sum("balance")).first()[0] == pytest.approx(310)
