"""Annualised internal rate of return of grouped cash flows, on the executors.

Flows are an `array<struct<offset:int, amount:double>>` per group (netted by
offset first, so the array is bounded by the days a group spans).  The solver
is a bisection on `[-0.999, 1000]` folded with `aggregate` over 100 steps; NPV
uses actual/365.  A fold step that no longer moves the bracket ends the search,
which gives the same rate as running all 100 steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER = -0.999
UPPER = 1000.0
STEPS = 100
TOLERANCE = 1e-5


def _npv(arr: str, rate: str) -> str:
    return f"aggregate({arr}, 0D, (acc, f) -> acc + f.amount / power(1D + {rate}, f.offset / 365D))"


def with_xirr(df: DataFrame, flows_col: str, rate_col: str = "rate", status_col: str = "status") -> DataFrame:
    """Add the annual XIRR of `flows_col` and a status.

    Zero flows are ignored.  No flows: rate 0, `no_flows`; no inflow: -1,
    `no_inflow`; no outflow: 0, `no_outflow`.  Otherwise the last bisection
    midpoint, with status `unbracketed` when NPV has the same sign at both ends.
    """
    nz = "_xirr_nz"
    staged = df.withColumn(nz, F.expr(f"array_sort(filter({flows_col}, f -> f.amount != 0D))"))
    staged = staged.withColumn("_xirr_lo_pos", F.expr(f"{_npv(nz, str(LOWER) + 'D')} > 0D"))
    staged = staged.withColumn("_xirr_hi_pos", F.expr(f"{_npv(nz, str(UPPER) + 'D')} > 0D"))
    step = (
        f"IF(s.done, s, aggregate(array((s.lo + s.hi) / 2D), s, (s2, m) -> "
        f"aggregate(array({_npv(nz, 'm')}), s2, (s3, v) -> "
        f"IF(abs(v) < {TOLERANCE}D, named_struct('lo', s3.lo, 'hi', s3.hi, 'mid', m, 'done', true), "
        f"IF((v > 0D) = _xirr_lo_pos, "
        f"named_struct('lo', m, 'hi', s3.hi, 'mid', m, 'done', m = s3.lo OR m = s3.hi), "
        f"named_struct('lo', s3.lo, 'hi', m, 'mid', m, 'done', m = s3.lo OR m = s3.hi))))))"
    )
    solve = (
        f"aggregate(sequence(1, {STEPS}), "
        f"named_struct('lo', {LOWER}D, 'hi', {UPPER}D, 'mid', 0D, 'done', false), (s, i) -> {step}).mid"
    )
    has_pos = F.expr(f"exists({nz}, f -> f.amount > 0D)")
    has_neg = F.expr(f"exists({nz}, f -> f.amount < 0D)")
    n = F.size(F.col(nz))
    rate = (F.when(n == 0, F.lit(0.0)).when(~has_pos, F.lit(-1.0)).when(~has_neg, F.lit(0.0))
            .otherwise(F.expr(solve)))
    status = (F.when(n == 0, F.lit("no_flows")).when(~has_pos, F.lit("no_inflow"))
              .when(~has_neg, F.lit("no_outflow"))
              .when(F.col("_xirr_lo_pos") == F.col("_xirr_hi_pos"), F.lit("unbracketed"))
              .otherwise(F.lit("ok")))
    return staged.withColumn(rate_col, rate).withColumn(status_col, status).drop(nz, "_xirr_lo_pos", "_xirr_hi_pos")
