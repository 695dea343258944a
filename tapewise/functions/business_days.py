"""Business-day counts under a holiday calendar.

`ord(d)` is the number of business days before `d`; the business days in
`[a, b)` are then `max(0, ord(b) - ord(a))`.  Weekdays before `d` have a closed
form; only the weekday holidays before `d` come from the calendar table, which
has one row per day of its span (25 years is about 9,100 rows, so it is always
broadcast).  Dates outside the span still count weekdays: before it no holiday
has passed, after it all of them have.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.schema import BUSINESS_DAYS_PER_MONTH, CALENDAR_END, CALENDAR_START

# A Monday: weekday arithmetic counts from here.
_ANCHOR_MONDAY = "1970-01-05"


def weekdays_before(d: Column) -> Column:
    """Number of Monday-Friday dates before `d`, counted from a fixed Monday (may be negative)."""
    n = F.datediff(d, F.to_date(F.lit(_ANCHOR_MONDAY)))
    return (F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))).cast("int")


def business_calendar(holidays: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per date of `[start, end + 1 day]` with the holiday count before it.

    Columns: `day`, `is_business_day`, `holidays_before` (weekday holidays of the
    span strictly before `day`).  The extra last day carries the span's total.
    """
    spark = holidays.sparkSession
    stop = (_dt.date.fromisoformat(end) + _dt.timedelta(days=1)).isoformat()
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(stop)))).alias("day"))
    hol = (holidays.select(F.col("holiday").alias("day")).where(F.col("day").isNotNull())
           .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
           .distinct().withColumn("_hol", F.lit(True)))
    cal = days.join(F.broadcast(hol), "day", "left")
    weekday = F.dayofweek("day").between(2, 6)
    is_hol_weekday = (weekday & F.col("_hol").isNotNull()).cast("int")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return cal.select(
        "day",
        (weekday & F.col("_hol").isNull()).alias("is_business_day"),
        F.coalesce(F.sum(is_hol_weekday).over(w), F.lit(0)).cast("int").alias("holidays_before"),
    )


def _span(calendar_start: str, calendar_end: str):
    stop = (_dt.date.fromisoformat(calendar_end) + _dt.timedelta(days=1)).isoformat()
    return F.to_date(F.lit(calendar_start)), F.to_date(F.lit(stop))


def _clamped(d: Column, start: str, end: str) -> Column:
    lo, hi = _span(start, end)
    return F.least(F.greatest(d, lo), hi)


def with_ordinal(df: DataFrame, calendar: DataFrame, date_col: str, out_col: str,
                 start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Add `out_col` = business-day ordinal of `date_col` (null for a null date).

    A broadcast lookup of the bounded calendar, so the table itself is not shuffled.
    Grouping by day tells Spark that days are unique, so a report that does not
    use the ordinal does without the lookup.
    """
    key = f"_{out_col}_key"
    cal = calendar.groupBy(F.col("day").alias(key)).agg(F.max("holidays_before").alias(f"_{out_col}_hb"))
    joined = df.join(F.broadcast(cal), _clamped(F.col(date_col), start, end) == F.col(key), "left")
    return joined.withColumn(out_col, weekdays_before(F.col(date_col)) - F.col(f"_{out_col}_hb")).drop(
        key, f"_{out_col}_hb")


def scalar_ordinal(calendar: DataFrame, d, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """Business-day ordinal of a literal date, as a scalar subquery on the calendar."""
    lit_d = F.to_date(F.lit(str(d)))
    hb = calendar.where(F.col("day") == _clamped(lit_d, start, end)).select(F.max("holidays_before")).scalar()
    return weekdays_before(lit_d) - hb


def business_days(ord_start: Column, ord_end: Column) -> Column:
    """Business days in `[start, end)`, never below 0; null if either ordinal is null."""
    # `greatest` skips nulls, so the null case needs its own guard.
    return F.when(ord_start.isNotNull() & ord_end.isNotNull(), F.greatest(ord_end - ord_start, F.lit(0)))


def discount(amount: Column, rate: Column, bdays: Column) -> Column:
    """`amount / (1 + rate) ** (bdays / 21)`; null when the divisor is 0."""
    return F.try_divide(amount, F.pow(F.lit(1.0) + rate, bdays / F.lit(float(BUSINESS_DAYS_PER_MONTH))))
