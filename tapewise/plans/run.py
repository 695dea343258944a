"""A portfolio run: the tables of one folder, a reference date and the derived frames.

Everything is lazy; each property builds a plan on top of the previous ones, so
a report reads only the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.business_days import business_calendar
from tapewise.operators import enrich, snapshot
from tapewise.sources.tables import read_table, read_tape, spread

# Reporting date used when a caller gives none.
DEFAULT_AS_OF = "2025-06-16"
GRACE_DAYS = 15
OVER_DAYS = 90


class PortfolioRun:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, grace_days: int = GRACE_DAYS,
                 over_days: int = OVER_DAYS, products=None, cohorts=None, tape: DataFrame | None = None,
                 snapshot_df: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.grace_days = grace_days
        self.over_days = over_days
        self.products = products
        self.cohorts = cohorts
        self._tape = tape
        self._snapshot = snapshot_df

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name)
        return spread(df, "line_id") if name == "tape_lines" else df

    @cached_property
    def tape(self) -> DataFrame:
        return self._tape if self._tape is not None else read_tape(self.spark, self.tables_dir)

    @cached_property
    def calendar(self) -> DataFrame:
        # About 9,100 rows, looked up several times per report: built once and kept.
        return business_calendar(self.table("holidays")).cache()

    @cached_property
    def enriched(self) -> DataFrame:
        # Without the business-day term: reports that need it add it with `with_terms`.
        return enrich.enrich(self.tape, self.calendar, terms=False)

    def with_terms(self, df: DataFrame) -> DataFrame:
        """`df` (from this run) with term_bd and acquisition added."""
        if "acquisition" in df.columns:
            return df
        return enrich.with_terms(df, self.calendar)

    @cached_property
    def snapshot(self) -> DataFrame:
        if self._snapshot is not None:
            return self._snapshot
        return snapshot.snapshot(self.enriched, self.calendar, self.as_of, self.grace_days, self.over_days)

    @cached_property
    def _selection_source(self) -> DataFrame:
        """The tape as stored, for the checks whether any row has a product or a cohort."""
        if self._tape is not None:
            return self._tape
        return read_table(self.spark, self.tables_dir, "installments")

    @cached_property
    def portfolio(self) -> DataFrame:
        """The run's products and cohorts (by default every non-null one), after contract-level flags."""
        return self.portfolio_with(self.products, self.cohorts)

    def portfolio_with(self, products=None, cohorts=None) -> DataFrame:
        return snapshot.filter_portfolio(self.snapshot, products, cohorts, source=self._selection_source)
