"""Stored jobs: reports written as tables, replaced per reference date on rerun.

Outputs go below a root folder (by default `<spark.checkpoint.dir>/tapewise`).
Per-date outputs are Parquet tables partitioned by `as_of` (or
`snapshot_date`) and written with dynamic partition overwrite, so a rerun
replaces that date only.  `risk_report_refresh` writes the snapshot once, builds
every report from the written table (cutting the lineage) and keeps each run in
its own folder; a stopped run resumes where it stopped.

Jobs with `**settings` take those of `PortfolioRun`: grace_days, over_days,
products and cohorts.
"""

from __future__ import annotations

import hashlib
import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions.dates import as_date
from tapewise.operators import (aging, concentration, curate, defaults, enrich, feed, origination, returns, roll, vintage,
                                snapshot, uploads, waterfall)
from tapewise.operators.snapshot import SNAPSHOT_COLUMNS
from tapewise.plans.run import DEFAULT_AS_OF, GRACE_DAYS, OVER_DAYS, PortfolioRun
from tapewise.session import work_dir
from tapewise.sources import csv_files, tape_files
from tapewise.sources.tables import table_path


def output_root(spark: SparkSession, root: str | None = None, tables_dir: str | None = None) -> str:
    """The folder jobs write below: `root`, or a folder in the shared checkpoint folder keyed by the input."""
    if root:
        return root.rstrip("/")
    key = hashlib.sha1((tables_dir or "").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tapewise/{key}"


def _write_partition(df: DataFrame, path: str, partition_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a table at `path` was fully written (its `_SUCCESS` marker exists)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A digest of the tables' file names, sizes and modification times; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, name) for name in names]))
    total = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:12]


def _for_date(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("as_of", as_date(as_of))


def _read_date(spark: SparkSession, path: str, as_of, col: str = "as_of") -> DataFrame:
    return spark.read.parquet(path).where(F.col(col) == as_date(as_of)).drop(col)


# --- tape ingestion ----------------------------------------------------------------------------

def _load_lines(lines: DataFrame, out: str, separator: str | None = None, with_file: bool = False) -> DataFrame:
    """Write the file layouts, then the quarantined lines and the clean tape that both read them."""
    spark = lines.sparkSession
    _write(tape_files.file_layouts(lines, separator), f"{out}/file_layouts")
    layouts = spark.read.parquet(f"{out}/file_layouts")
    _write(tape_files.quarantine_bad_lines(lines, layouts=layouts), f"{out}/quarantine_bad_lines")
    _write(tape_files.ingest_tape_lines(lines, layouts=layouts, with_file=with_file), f"{out}/tape")
    return spark.read.parquet(f"{out}/tape")


def ingest_tape_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the uploaded tape files into the clean tape table and the quarantine table."""
    return _load_lines(PortfolioRun(spark, tables_dir).table("tape_lines"), output_root(spark, root, tables_dir))


def load_csv_uploads(spark: SparkSession, folder: str, separator: str | None = None, root: str | None = None) -> DataFrame:
    """Load the CSV files in `folder` into a clean tape with the name of each row's file.

    Files keep their line order, however many tasks read them, and each has its own
    header and separator unless `separator` is given.  Lines with too many fields
    go to the quarantine table.
    """
    tape = _load_lines(csv_files.read_csv_lines(spark, folder), f"{output_root(spark, root, folder)}/csv", separator, with_file=True)
    return tape.withColumn("file_name", csv_files.base_name(F.col("file_name")))


def uploaded_portfolio_reports(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                               grace_days: int = GRACE_DAYS, over_days: int = OVER_DAYS) -> DataFrame:
    """Load every uploaded file and report on each as a portfolio of its own, even where ids recur in other files.

    Writes the quarantined lines, the clean tape, and the snapshot and aging of each
    file in a folder of its own; returns the stored headline figures, one row per file.
    """
    out = f"{output_root(spark, root, tables_dir)}/uploaded_portfolios"
    r = PortfolioRun(spark, tables_dir, as_of=as_of)
    tape = _load_lines(r.table("tape_lines"), out, with_file=True)
    states = uploads.with_selection(snapshot.snapshot(
        enrich.enrich(tape, r.calendar, terms=False), r.calendar, as_of, grace_days, over_days, within="file_name"))
    by_file = lambda df, name: df.hint("rebalance", "file_name").write.mode("overwrite").partitionBy("file_name").parquet(f"{out}/{name}")
    by_file(states, "snapshot")
    # The schema keeps a file name that looks like a number as text.
    stored = spark.read.schema(states.schema).parquet(f"{out}/snapshot")
    by_file(uploads.aging_by_file(stored.where("selected")), "aging_by_cohort")
    _write(uploads.headline_figures(spark.read.parquet(f"{out}/file_layouts"), stored, as_of), f"{out}/headline_figures")
    return spark.read.parquet(f"{out}/headline_figures")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out = output_root(spark, root, tables_dir)
    lines = PortfolioRun(spark, tables_dir).table("tape_lines")
    _write(tape_files.quarantine_bad_lines(lines), f"{out}/quarantine_bad_lines")
    return spark.read.parquet(f"{out}/quarantine_bad_lines")


def curated_tape(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the tape with one spelling for each value and one row for each installment, and return it.

    The stored table is partitioned by status, so that the rows left out, copies
    and superseded versions, lie next to those kept.
    """
    out = f"{output_root(spark, root, tables_dir)}/curated_tape"
    tape = PortfolioRun(spark, tables_dir).tape
    _write(curate.spellings(tape), f"{out}/spellings")
    known = spark.read.parquet(f"{out}/spellings")
    repeated = _kept(curate.repeated_installments(tape), f"{out}/repeated_installments")
    several, single = curate.split_repeated(tape, repeated)
    compared = _kept(curate.unified(several, known), f"{out}/compared")
    curate.with_status(compared).write.mode("overwrite").partitionBy("status").parquet(f"{out}/rows")
    curate.unified(single, known).write.mode("append").parquet(f"{out}/rows/status={curate.KEPT}")
    return spark.read.parquet(f"{out}/rows").where(F.col("status") == curate.KEPT).select(tape.columns)


# --- enrichment and snapshot -------------------------------------------------------------------

def enrich_tape(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the enriched tape (all tape columns plus cohort, term, acquisition and curve)."""
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir)
    _write(enrich.enrich_tape(r.tape, r.calendar), f"{out}/enriched_tape")
    return spark.read.parquet(f"{out}/enriched_tape")


def portfolio_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                       **settings) -> DataFrame:
    """Daily entry job: store the state of every installment for one date, partitioned by snapshot_date."""
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    _write_partition(r.snapshot.select(*SNAPSHOT_COLUMNS), f"{out}/portfolio_snapshot", "snapshot_date")
    return _read_date(spark, f"{out}/portfolio_snapshot", as_of, "snapshot_date").select(
        as_date(as_of).alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:])


# --- tab reports -------------------------------------------------------------------------------

def aging_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                 **settings) -> DataFrame:
    """Write the aging long table and both matrices for one date; returns the long table."""
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    long_path = f"{out}/aging_report/aging_by_cohort"
    _write_partition(_for_date(aging.aging_by_cohort(r.portfolio), as_of), long_path, "as_of")
    written = _read_date(spark, long_path, as_of)
    matrix = aging.aging_matrix(written)
    _write_partition(_for_date(matrix, as_of), f"{out}/aging_report/aging_matrix", "as_of")
    _write_partition(_for_date(aging.aging_share_matrix(matrix), as_of), f"{out}/aging_report/aging_share_matrix",
                     "as_of")
    return written


def roll_rate_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, months: int = 6,
                     root: str | None = None, **settings) -> DataFrame:
    """Write contract snapshots, transitions, trend and latest matrix for one date; returns transitions."""
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    dates = roll.roll_dates(as_of, months)
    snap_path = f"{out}/roll_rate_report/contract_snapshots"
    _write_partition(_for_date(roll.contract_snapshots(r.portfolio, dates), as_of), snap_path, "as_of")
    snaps = _read_date(spark, snap_path, as_of)
    tr_path = f"{out}/roll_rate_report/roll_transitions"
    _write_partition(_for_date(roll.roll_transitions(snaps, dates), as_of), tr_path, "as_of")
    transitions = _read_date(spark, tr_path, as_of)
    _write_partition(_for_date(roll.roll_trend(transitions), as_of), f"{out}/roll_rate_report/roll_trend", "as_of")
    _write_partition(_for_date(roll.roll_matrix_latest(transitions), as_of),
                     f"{out}/roll_rate_report/roll_matrix_latest", "as_of")
    return transitions


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write a small table that several later steps read, and read it back."""
    _write(df, path)
    return df.sparkSession.read.parquet(path)


def _cohorts(df: DataFrame) -> list:
    """The cohorts of a stored table in order, one for each month of the book's history."""
    return sorted(row[0] for row in df.select("cohort").where("cohort is not null").distinct().collect())


def cohort_yield_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                        **settings) -> DataFrame:
    """Write the yield tab: volumes, both terminal values and both yields per cohort."""
    out = f"{output_root(spark, root, tables_dir)}/cohort_yield_report"
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    flows = _kept(returns.cash_flows(r.with_terms(r.portfolio)), f"{out}/flows")
    rep = returns.cohort_yield_report(flows, as_of, r.table("haircuts"), r.table("provisions"))
    _write_partition(_for_date(rep, as_of), f"{out}/yields", "as_of")
    return _read_date(spark, f"{out}/yields", as_of)


def cashflow_matrix(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None, **settings) -> DataFrame:
    """Day by cohort matrix of net cash flows after haircuts, from a stored table of flows."""
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    flows = _kept(returns.cash_flows(r.portfolio), f"{output_root(spark, root, tables_dir)}/cashflow_matrix/flows")
    terminal = returns.terminal_value_haircut(returns.remaining_book(flows), r.table("haircuts"))
    return returns.cashflow_matrix(returns.cohort_cashflows(returns.after_haircut(flows, r.table("haircuts")), as_of), terminal, _cohorts(flows))


def waterfall_matrix(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None, **settings) -> DataFrame:
    """Settlement status by cohort, from a stored table of totals."""
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    totals = _kept(waterfall.waterfall_totals(r.portfolio), f"{output_root(spark, root, tables_dir)}/waterfall_matrix/totals")
    return waterfall.waterfall_matrix(totals, _cohorts(totals))


def collection_triangle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None, **settings) -> DataFrame:
    """Cohort by months on book: percent collected, from the stored curve."""
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    curve = vintage.collection_curve(r.portfolio, as_of)
    return vintage.vintage_triangle(_kept(curve, f"{output_root(spark, root, tables_dir)}/collection_triangle/curve"))


def par_triangle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None, **settings) -> DataFrame:
    """Cohort by months on book: percent at risk, from the stored curve."""
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    curve = vintage.par_vintage(r.portfolio, as_of, r.over_days)
    return vintage.vintage_triangle(_kept(curve, f"{output_root(spark, root, tables_dir)}/par_triangle/curve"))


def _settings_folder(spark: SparkSession, kind: str, root: str, chosen: dict) -> str:
    """A folder below `root` that stands for one set of settings; `settings.json` in it says which."""
    plain = {k: sorted(map(str, v)) if isinstance(v, (list, tuple)) else v for k, v in sorted(chosen.items())}
    text = json.dumps(plain, default=str)
    out = f"{root}/{kind}/{hashlib.sha1(text.encode()).hexdigest()[:12]}"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/settings.json")
    return out


def yield_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, haircuts: dict | None = None,
              provisions: dict | None = None, root: str | None = None, **settings) -> DataFrame:
    """Store the cohort yields of one date under a user's own settings, with the flows and provisions behind them.

    `haircuts` (cohort -> percent) and `provisions` (bucket -> percent, 100 for
    buckets it lacks) replace the tables of those names.  Each date and set of
    settings has its own folder below `yield_runs`.
    """
    chosen = {"as_of": str(as_of), "haircuts": haircuts and {str(k): v for k, v in haircuts.items()}, "provisions": provisions, **settings}
    out = _settings_folder(spark, "yield_runs", output_root(spark, root, tables_dir), chosen)
    r = PortfolioRun(spark, tables_dir, as_of=as_of, **settings)
    rates = lambda given, name, schema: r.table(name) if given is None else spark.createDataFrame(
        [(k, float(v)) for k, v in given.items()], schema)
    cuts = rates(haircuts and {str(k): v for k, v in haircuts.items()}, "haircuts", "cohort string, haircut_pct double")
    kept = rates(provisions, "provisions", "bucket string, provision_pct double")
    flows = _kept(returns.cash_flows(r.with_terms(r.portfolio)), f"{out}/flows")
    _write(returns.provision_audit(returns.remaining_book(flows), kept), f"{out}/provision_audit")
    _write(returns.cohort_yield_report(flows, as_of, cuts.withColumn("cohort", F.to_date("cohort")), kept), f"{out}/yields")
    return spark.read.parquet(f"{out}/yields")


# Settings of the stored run for consumer loans.
CONSUMER_PRODUCTS = ["PAYROLL", "VEHICLE"]
CONSUMER_COHORTS = ("2023-01", "2024-12")
# Settings of their stored yield run at the end of 2024, over older cohorts.
YIELD_AS_OF = "2024-12-31"
YIELD_COHORTS = ("2022-01", "2023-12")
YIELD_PROVISIONS = {"current": 0.5, "d1_30": 5, "d31_60": 15, "d61_90": 30, "d91_120": 50, "d121_150": 70,
                    "d151_180": 85, "d181_360": 95, "d361_plus": 100, "unknown": 100}


def risk_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, view: str = "installment", months: int = 6,
             root: str | None = None, **settings) -> DataFrame:
    """Store the risk reports of one date under a user's own settings; returns early default against loss.

    Each date and set of settings has its own folder below `risk_runs`: running
    them again replaces their tables and no others.  `settings.json` there says
    what the folder holds.  The snapshot covers the whole tape, the reports the
    selected products and cohorts.
    """
    out = _settings_folder(spark, "risk_runs", output_root(spark, root, tables_dir),
                           {"as_of": str(as_of), "view": view, "months": months, **settings})
    _write(PortfolioRun(spark, tables_dir, as_of=as_of, **settings).snapshot, f"{out}/snapshot")
    run = PortfolioRun(spark, tables_dir, as_of=as_of, snapshot_df=spark.read.parquet(f"{out}/snapshot"), **settings)
    dates = roll.roll_dates(as_of, months)
    _write(aging.aging_by_cohort(run.portfolio), f"{out}/aging_by_cohort")
    _write(vintage.par_vintage(run.portfolio, as_of, run.over_days), f"{out}/par_vintage")
    _write(roll.roll_trend(roll.roll_transitions(roll.contract_snapshots(run.portfolio, dates), dates), wide=True), f"{out}/roll_trend")
    _write(defaults.default_vs_loss(run.portfolio, as_of, run.over_days, view), f"{out}/default_vs_loss")
    return spark.read.parquet(f"{out}/default_vs_loss")


def _months(first: str, last: str) -> list:
    """First days of the months from `first` to `last` (yyyy-mm)."""
    return [d.replace(day=1) for d in roll.month_ends(f"{first}-01", f"{last}-01")]


def consumer_risk_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored risk run for payroll and vehicle loans of 2023 and 2024: 30 days of grace, loss after 60, whole contracts."""
    return risk_run(spark, tables_dir, view="contract", root=root, grace_days=30, over_days=60,
                    products=CONSUMER_PRODUCTS, cohorts=_months(*CONSUMER_COHORTS))


def consumer_yield_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored yield run for payroll and vehicle loans of 2022 and 2023 at the end of 2024."""
    return yield_run(spark, tables_dir, as_of=YIELD_AS_OF, provisions=YIELD_PROVISIONS, root=root,
                     products=CONSUMER_PRODUCTS, cohorts=_months(*YIELD_COHORTS))


# --- payment feed ------------------------------------------------------------------------------

def payment_feed_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the de-duplicated feed into the tape and write the updated tape; quarantine unmatched events.

    The events of every feed are kept, so the tape holds the latest state over
    all feeds merged so far, in whatever order they come.  Merging a feed again
    changes nothing.
    """
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir)
    new = r.table("payment_feed")
    _write(new, f"{out}/feed_events/feed={_version(spark, tables_dir, 'payment_feed')}")
    fd = spark.read.schema(new.schema).parquet(f"{out}/feed_events")
    _write(feed.unmatched_feed_events(fd, r.tape), f"{out}/unmatched_feed_events")
    _write(feed.payment_feed_upsert(r.tape, feed.payment_feed_latest(fd)), f"{out}/tape_with_feed")
    return spark.read.parquet(f"{out}/tape_with_feed")


def unmatched_feed_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out = output_root(spark, root, tables_dir)
    r = PortfolioRun(spark, tables_dir)
    _write(feed.unmatched_feed_events(r.table("payment_feed"), r.tape), f"{out}/unmatched_feed_events")
    return spark.read.parquet(f"{out}/unmatched_feed_events")


# --- full refresh ------------------------------------------------------------------------------

def _tab_reports(r: PortfolioRun) -> dict:
    """The eleven report tabs, each as one or more named tables over the default portfolio."""
    p, a = r.portfolio, r.as_of
    hc, pv = r.table("haircuts"), r.table("provisions")
    dates = roll.roll_dates(a, 6)
    return {
        "origination_summary": lambda: origination.origination_summary(r.with_terms(p)),
        "cohort_xirr": lambda: returns.cohort_xirr(p, a, hc),
        "cohort_xirr_provisioned": lambda: returns.cohort_xirr_provisioned(p, a, pv),
        "early_default_rates": lambda: defaults.early_default_rates(p, a),
        "default_vs_loss": lambda: defaults.default_vs_loss(p, a, r.over_days),
        "collection_curve": lambda: vintage.collection_curve(p, a),
        "par_vintage": lambda: vintage.par_vintage(p, a, r.over_days),
        "aging_by_cohort": lambda: aging.aging_by_cohort(p),
        "payment_waterfall": lambda: waterfall.payment_waterfall(waterfall.payment_components(p)),
        "roll_transitions": lambda: roll.roll_transitions(roll.contract_snapshots(p, dates), dates),
        "portfolio_kpis": lambda: concentration.portfolio_kpis(p),
        "top_debtors": lambda: concentration.top_debtors(p),
        "exposure_by_sector": lambda: concentration.exposure_by(p, "sector"),
        "exposure_by_rating": lambda: concentration.exposure_by(p, "rating"),
        "exposure_by_state": lambda: concentration.exposure_by(p, "state"),
    }


def risk_report_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                        **settings) -> DataFrame:
    """Rebuild the snapshot and every report tab for one date, resuming after a stop.

    The full snapshot is written first; reports read the written table.  Every
    run has its own folder, which its manifest completes.  A run without one was
    stopped: the next run with the same input files and settings builds only
    what it lacks.  Returns the manifest, one row per report: name, path and row
    count of its stored table.
    """
    version = _version(spark, tables_dir, "installments", "holidays", "haircuts", "provisions")
    key = hashlib.sha1(repr((version, sorted(settings.items()))).encode()).hexdigest()[:12]
    runs = f"{output_root(spark, root, tables_dir)}/risk_reports/as_of={as_of}/{key}"
    out = next(f"{runs}/{n}" for n in count(1) if not _committed(spark, f"{runs}/{n}/manifest"))
    snap_path = f"{out}/snapshot"
    if not _committed(spark, snap_path):
        _write(PortfolioRun(spark, tables_dir, as_of=as_of, **settings).snapshot, snap_path)
    run = PortfolioRun(spark, tables_dir, as_of=as_of, snapshot_df=spark.read.parquet(snap_path), **settings)
    manifest = None
    for name, build in _tab_reports(run).items():
        path = f"{out}/{name}"
        if not _committed(spark, path):
            _write(build(), path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        manifest = counted if manifest is None else manifest.unionByName(counted)
    _write(manifest.coalesce(1), f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")
