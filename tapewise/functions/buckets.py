"""Aging buckets and payment-waterfall statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewise.schema import BUCKETS, BUCKET_UPPER, LATE_BANDS, UNKNOWN_BUCKET, WATERFALL_MICRO


def bucket_ord(dpd: Column) -> Column:
    """Ordinal 0..8 of the aging bucket of `dpd` (closed on the right); null for null."""
    expr = F.when(dpd.isNull(), F.lit(None).cast("int"))
    for i, upper in enumerate(BUCKET_UPPER):
        expr = expr.when(dpd <= upper, F.lit(i))
    return expr.otherwise(F.lit(len(BUCKET_UPPER)))


def bucket_label(ordinal: Column) -> Column:
    """Bucket label of an ordinal from `bucket_ord`; `unknown` for null."""
    expr = F.when(ordinal.isNull(), F.lit(UNKNOWN_BUCKET))
    for i, name in enumerate(BUCKETS):
        expr = expr.when(ordinal == i, F.lit(name))
    return expr


def bucket(dpd: Column) -> Column:
    """Bucket label of `dpd`, told from its days directly: labels of ordinals would work out each ordinal many times."""
    expr = F.when(dpd.isNull(), F.lit(UNKNOWN_BUCKET))
    for upper, name in zip(BUCKET_UPPER, BUCKETS):
        expr = expr.when(dpd <= upper, F.lit(name))
    return expr.otherwise(F.lit(BUCKETS[-1]))


def bucket_order(label: Column) -> Column:
    """Sort key of a bucket label: closed first, then current..d361_plus, unknown last."""
    expr = F.when(label == "closed", F.lit(-1))
    for i, name in enumerate(BUCKETS):
        expr = expr.when(label == name, F.lit(i))
    return expr.otherwise(F.lit(99))


def _band(days: Column, prefix: str) -> Column:
    """Late or open band (1-30 .. 361_plus) of a positive day count."""
    expr = None
    for upper, name in zip(BUCKET_UPPER[1:], LATE_BANDS):
        cond = days <= upper
        expr = F.when(cond, F.lit(f"{prefix}_{name}")) if expr is None else expr.when(cond, F.lit(f"{prefix}_{name}"))
    return expr.otherwise(F.lit(f"{prefix}_{LATE_BANDS[-1]}"))


def paid_macro(delta: Column) -> Column:
    """Macro status of a paid leg from `delta` = pay_date - due_date in days."""
    return F.when(delta < 0, "prepaid").when(delta == 0, "on_time").otherwise("paid_late")


def paid_micro(delta: Column) -> Column:
    return (F.when(delta <= -61, "prepaid_61_plus")
            .when(delta <= -31, "prepaid_31_60")
            .when(delta < 0, "prepaid_1_30")
            .when(delta == 0, "on_time")
            .otherwise(_band(delta, "late")))


def open_macro(dpd: Column) -> Column:
    return F.when(dpd > 0, "overdue").otherwise("not_due")


def open_micro(dpd: Column) -> Column:
    return F.when(dpd > 0, _band(dpd, "open")).otherwise("not_due")


def status_ord(micro: Column) -> Column:
    """Position 1..21 of a micro status in waterfall order."""
    expr = None
    for i, name in enumerate(WATERFALL_MICRO, start=1):
        expr = F.when(micro == name, F.lit(i)) if expr is None else expr.when(micro == name, F.lit(i))
    return expr
