"""Point-in-time installment state, written once and reused for every date.

The rules take the reference date as a Column, so the same expressions serve a
single snapshot, a list of month-ends (contract snapshots, roll rates) and the
monthly cuts of the vintage curves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewise.schema import OPEN_THRESHOLD, SETTLEMENT_TOLERANCE


def is_paid(pay_date: Column, as_of: Column) -> Column:
    return F.coalesce(pay_date <= as_of, F.lit(False))


def paid_asof(paid_flag: Column, paid: Column) -> Column:
    return F.when(paid_flag, paid).otherwise(F.lit(0.0))


def settled(paid_flag: Column, paid_asof_col: Column, curve: Column) -> Column:
    return paid_flag & F.coalesce(paid_asof_col >= curve - SETTLEMENT_TOLERANCE, F.lit(False))


def balance(settled_flag: Column, face: Column, paid_asof_col: Column) -> Column:
    return F.when(settled_flag, F.lit(0.0)).otherwise(F.greatest(face - paid_asof_col, F.lit(0.0)))


def dpd(settled_flag: Column, due_date: Column, as_of: Column) -> Column:
    return F.when(settled_flag, F.lit(0)).otherwise(F.datediff(as_of, due_date))


def is_open(balance_col: Column) -> Column:
    return F.coalesce(balance_col > OPEN_THRESHOLD, F.lit(False))


def state_columns(as_of: Column, prefix: str = "") -> dict[str, Column]:
    """Expressions for is_paid, paid_asof, settled, balance, dpd and is_open at `as_of`.

    They read `pay_date`, `due_date`, `face`, `paid` and `curve`; each refers to
    the previous ones by expression, so they can go into one `select`.
    """
    p = is_paid(F.col("pay_date"), as_of)
    pa = paid_asof(p, F.col("paid"))
    s = settled(p, pa, F.col("curve"))
    b = balance(s, F.col("face"), pa)
    return {
        f"{prefix}is_paid": p,
        f"{prefix}paid_asof": pa,
        f"{prefix}settled": s,
        f"{prefix}balance": b,
        f"{prefix}dpd": dpd(s, F.col("due_date"), as_of),
        f"{prefix}is_open": is_open(b),
    }
