"""Pivoted reports agree with the long tables they are built from."""

import pytest
from pyspark.sql import functions as F

from tapewise.plans import jobs, reports


def test_cashflow_matrix_matches_flows(spark, small_dir):
    m = jobs.cashflow_matrix(spark, small_dir)
    flows = reports.cohort_cashflows(spark, small_dir)
    tv = {r.cohort.strftime("%Y-%m"): r.terminal_value for r in reports.terminal_value_haircut(spark, small_dir).collect()}
    body = m.where(F.col("row") == "flow")
    span = flows.agg(F.min("offset"), F.max("offset")).first()
    assert body.count() == span[1] - span[0] + 1
    sums = {r.cohort.strftime("%Y-%m"): r.s for r in flows.groupBy("cohort").agg(F.sum("amount").alias("s")).collect()}
    got = body.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in sums]).first().asDict()
    assert got == pytest.approx(sums)
    foot = m.where(F.col("row") == "terminal_value").first().asDict()
    assert {c: foot[c] for c in tv} == pytest.approx(tv)


def test_waterfall_matrix_totals(spark, small_dir):
    m = jobs.waterfall_matrix(spark, small_dir)
    cohorts = [c for c in m.columns if c not in ("macro", "micro", "status_ord")]
    rows = {r.micro: r.asDict() for r in m.collect()}
    status = [r for k, r in rows.items() if k not in ("allocated", "original_face")]
    for c in cohorts:
        assert sum(r[c] for r in status) == pytest.approx(rows["allocated"][c])
    faces = {r.cohort.strftime("%Y-%m"): r.face_total for r in reports.cohort_volumes(spark, small_dir).collect()}
    assert {c: rows["original_face"][c] for c in faces} == pytest.approx(faces)


@pytest.mark.parametrize("triangle,curve", [("collection_triangle", "collection_curve"), ("par_triangle", "par_vintage")])
def test_triangles_match_curves(spark, small_dir, triangle, curve):
    tri = {r.cohort: r.asDict() for r in getattr(jobs, triangle)(spark, small_dir).collect()}
    cells = getattr(reports, curve)(spark, small_dir).collect()
    for r in cells:
        assert tri[r.cohort][f"mob_{r.mob}"] == pytest.approx(r.pct)
    filled = sum(v is not None for row in tri.values() for k, v in row.items() if k.startswith("mob_"))
    assert filled == len(cells)
