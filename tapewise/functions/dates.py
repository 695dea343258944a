"""Cohorts, months on book and month arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cohort(orig_date: Column) -> Column:
    """First day of the origination month."""
    return F.trunc(orig_date, "month")


def month_index(d: Column) -> Column:
    """Months since year 0, so that differences are whole calendar months."""
    return F.year(d) * 12 + F.month(d) - 1


def mob(d: Column, cohort_col: Column) -> Column:
    """Months on book: calendar months from the cohort month to the month of `d`."""
    return (month_index(d) - month_index(cohort_col)).cast("int")


def month_start(index: Column) -> Column:
    """First day of the month with the given month index."""
    return F.make_date((F.floor(index / 12)).cast("int"), (F.pmod(index, 12) + 1).cast("int"), F.lit(1))


def as_date(value) -> Column:
    """A literal date from a `datetime.date` or ISO text."""
    return F.to_date(F.lit(str(value)))
