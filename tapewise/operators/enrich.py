"""Enrichment that does not depend on the reference date.

Adds the cohort, months on book, the business-day term, the acquisition value
and the curve value (face discounted to an early payment date).  The calendar
lookups are broadcast joins of a bounded table, so enrichment is a map-only
stage on the tape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions import business_days as bd
from tapewise.functions import dates
from tapewise.schema import TAPE_COLUMNS


def with_ordinals(tape: DataFrame, calendar: DataFrame, columns=("orig_date", "due_date", "pay_date")) -> DataFrame:
    """Add `_ord_<column>` business-day ordinals for the given date columns."""
    out = tape
    for c in columns:
        out = bd.with_ordinal(out, calendar, c, f"_ord_{c}")
    return out


def cohort_and_mob(tape: DataFrame) -> DataFrame:
    """Per row: cohort (first day of the origination month), mob of due and payment dates."""
    c = dates.cohort(F.col("orig_date"))
    return tape.select("row_seq", c.alias("cohort"),
                       dates.mob(F.col("due_date"), c).alias("mob_due"),
                       dates.mob(F.col("pay_date"), c).alias("mob_pay"))


def acquisition_value(principal, face, rate, term_bd):
    """Principal when given, else face discounted over the business-day term.

    With no term and no principal the value is face at a zero rate and 0
    otherwise; a result that is not a finite number is 0.
    """
    discounted = bd.discount(face, rate, term_bd)
    no_term = F.when(rate == 0, face).otherwise(F.lit(0.0))
    raw = F.when(principal > 0, principal).when(term_bd.isNull(), no_term).otherwise(discounted)
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != float("inf"))
    return F.when(finite, raw).otherwise(F.lit(0.0))


def absent(df: DataFrame, *columns: str) -> bool:
    """Whether the tape was delivered without one of `columns`; a column of nulls is not absent."""
    return not set(columns) <= set(df.columns)


def curve_value(face, rate, pay_date, due_date, ord_pay, ord_due):
    """Face discounted to the payment date for a payment before the due date, else face."""
    early = pay_date.isNotNull() & due_date.isNotNull() & (pay_date < due_date)
    return F.when(early, bd.discount(face, rate, bd.business_days(ord_pay, ord_due))).otherwise(face)


def enrich(tape: DataFrame, calendar: DataFrame, terms: bool = True) -> DataFrame:
    """Tape plus cohort, curve and the due-date ordinal `_ord_due_date`; with `terms`, also term_bd and acquisition.

    The state on any date needs only the curve; the business-day term and the
    acquisition value (one more calendar lookup) can be added later with
    `with_terms`, after filters, by the reports that use them.

    A tape may lack date columns: without orig_date there is no cohort, and
    without due_date or pay_date no payment is early, so that the curve is face.
    """
    t = with_ordinals(tape, calendar, [c for c in ("due_date", "pay_date") if c in tape.columns])
    curve = F.col("face") if absent(tape, "due_date", "pay_date") else curve_value(
        F.col("face"), F.col("rate"), F.col("pay_date"), F.col("due_date"), F.col("_ord_pay_date"), F.col("_ord_due_date"))
    out = t.select(
        *[F.col(c) for c in tape.columns],
        (F.lit(None).cast("date") if absent(tape, "orig_date") else dates.cohort(F.col("orig_date"))).alias("cohort"),
        curve.alias("curve"),
        F.lit(None).cast("int").alias("_ord_due_date") if absent(tape, "due_date") else F.col("_ord_due_date"),
    )
    return with_terms(out, calendar) if terms else out


def with_terms(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add term_bd (business days from origination to due date) and the acquisition value.

    `df` must carry `_ord_due_date` (see `enrich`).
    """
    t = bd.with_ordinal(df, calendar, "orig_date", "_ord_orig_date")
    term = bd.business_days(F.col("_ord_orig_date"), F.col("_ord_due_date"))
    return t.withColumns({
        "term_bd": term,
        "acquisition": acquisition_value(F.col("principal"), F.col("face"), F.col("rate"), term),
    }).drop("_ord_orig_date")


def business_day_terms(tape: DataFrame, calendar: DataFrame) -> DataFrame:
    t = with_ordinals(tape, calendar, ("orig_date", "due_date"))
    return t.select("row_seq", bd.business_days(F.col("_ord_orig_date"), F.col("_ord_due_date")).alias("term_bd"))


def enrich_tape(tape: DataFrame, calendar: DataFrame) -> DataFrame:
    """The enriched tape: all tape columns plus cohort, term_bd, acquisition and curve."""
    return enrich(tape, calendar).select(*TAPE_COLUMNS, "cohort", "term_bd", "acquisition", "curve")
