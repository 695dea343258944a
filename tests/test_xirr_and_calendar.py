"""The grouped XIRR solver and business-day counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapewise.functions import business_days as bd
from tapewise.operators.returns import grouped_xirr
from tapewise.sources.tables import read_table

CASES = [
    ([(0, -1000), (365, 1100)], 0.1, "ok"),
    ([(0, -1000), (365, 550), (730, 605)], 0.1, "ok"),
    ([(0, -1000), (365, 500)], -0.5, "ok"),
    ([(0, 1000), (365, -1100)], 0.1, "ok"),
    ([(0, -1000), (30, 100)], 1000.0, "unbracketed"),
    ([(0, -1000), (1, 1100)], 1000.0, "unbracketed"),
    ([(0, 0)], 0.0, "no_flows"),
    ([(0, -1000)], -1.0, "no_inflow"),
    ([(1, 1000)], 0.0, "no_outflow"),
]


def test_xirr_cases(spark):
    rows = [(i, o, float(a)) for i, (flows, _, _) in enumerate(CASES) for o, a in flows]
    flows = spark.createDataFrame(rows, "g int, offset int, amount double")
    got = {r.g: (r.rate, r.status) for r in grouped_xirr(flows, ["g"]).collect()}
    for i, (_, rate, status) in enumerate(CASES):
        assert got[i][1] == status
        assert got[i][0] == pytest.approx(rate, abs=1e-6)


def test_xirr_npv_near_zero(spark):
    flows = spark.createDataFrame([(0, -500.0), (40, 120.0), (95, 130.0), (200, 300.0)], "offset int, amount double")
    rate = grouped_xirr(flows.withColumn("g", F.lit(1)), ["g"]).first().rate
    npv = sum(a / (1 + rate) ** (o / 365) for o, a in [(0, -500.0), (40, 120.0), (95, 130.0), (200, 300.0)])
    assert abs(npv) < 1e-4


BD_CASES = [
    ("2024-01-05", "2024-01-08", 1), ("2024-01-06", "2024-01-08", 0), ("2024-03-28", "2024-04-01", 1),
    ("2024-02-09", "2024-02-15", 4), ("2035-01-01", "2035-01-02", 1), ("2024-01-08", "2024-01-05", 0),
    (None, "2024-01-05", None), ("2009-12-31", "2010-01-05", 2),
]


def test_business_days(spark, small_dir):
    cal = bd.business_calendar(read_table(spark, small_dir, "holidays"))
    d = lambda s: dt.date.fromisoformat(s) if s else None
    df = spark.createDataFrame([(i, d(a), d(b)) for i, (a, b, _) in enumerate(BD_CASES)], "i int, a date, b date")
    df = bd.with_ordinal(bd.with_ordinal(df, cal, "a", "oa"), cal, "b", "ob")
    got = {r.i: r.n for r in df.select("i", bd.business_days(F.col("oa"), F.col("ob")).alias("n")).collect()}
    assert [got[i] for i in range(len(BD_CASES))] == [c[2] for c in BD_CASES]


def test_business_days_match_day_by_day_count(spark, small_dir):
    hol = {r.holiday for r in read_table(spark, small_dir, "holidays").collect()}
    cal = bd.business_calendar(read_table(spark, small_dir, "holidays"))
    pairs = [(dt.date(2010, 1, 1) + dt.timedelta(days=37 * i), dt.date(2010, 1, 1) + dt.timedelta(days=53 * i + 11))
             for i in range(120)]

    def count(a, b):
        n, x = 0, a
        while x < b:
            n += x.weekday() < 5 and not (x in hol and dt.date(2010, 1, 1) <= x <= dt.date(2034, 12, 31))
            x += dt.timedelta(days=1)
        return n

    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    df = bd.with_ordinal(bd.with_ordinal(df, cal, "a", "oa"), cal, "b", "ob")
    got = {r.i: r.n for r in df.select("i", bd.business_days(F.col("oa"), F.col("ob")).alias("n")).collect()}
    assert all(got[i] == count(a, b) for i, (a, b) in enumerate(pairs))
