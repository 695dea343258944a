"""The tape as a stored table that each day's payment events update.

Rows lie in a fixed number of parts by installment; those of a contract stay together,
since their like values then take little room.  An update reads and rewrites only the
parts that its events touch, once for all days that have passed since the last one;
every row goes through the batches of those days in turn.  Each part has two places:
an update writes to the one that is not in use, and a small state file, written last,
says which places count and what each day changed.  An update that is stopped
therefore leaves the table as it was, and the next run repeats it from the start.  No
more than two versions of a part are ever stored.

Every row carries the event that last set its payment, and only a later event
replaces it.  Days may thus be applied again or late without harm.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import key_sieve
from tapewise.operators import feed
from tapewise.plans.jobs import _committed, _version, _write, output_root
from tapewise.plans.run import PortfolioRun
from tapewise.schema import TAPE_COLUMNS

# Parts of a tape of a few million rows; a very large one needs a part for each GB or so.
PARTS = 32
# So many consecutive installments of a contract lie in one part; a very long contract is spread over several.
BLOCK = 64
_KEYS = feed.KEYS
# What the last update of a part changed in a row, day by day.
_CHANGES = "array<struct<day: date, paid: double>>"
_LOG = "received_on date, events bigint, unmatched bigint, changed_rows bigint, paid_change double"


def _part_of_event(parts: int, block: int) -> F.Column:
    """The part of the installment that an event names."""
    return F.pmod(F.hash("contract_id", F.floor(F.col("installment_no") / block).cast("int")), F.lit(parts))


def _part(parts: int, block: int) -> F.Column:
    """The part of a tape row; rows that name no installment never change and are spread evenly."""
    known = F.col("contract_id").isNotNull() & F.col("installment_no").isNotNull()
    return F.when(known, _part_of_event(parts, block)).otherwise(F.pmod(F.hash("row_seq"), F.lit(parts)))


class TapeStore:
    """A stored tape below `root`; `state` holds the place of each part and the log of days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        states = [json.loads(spark.read.text(path).first()[0]) for path in (f"{root}/state/{i}" for i in (0, 1))
                  if _committed(spark, path)]
        self.state = max(states, key=lambda s: s["version"], default=None)

    def create(self, tape: DataFrame, parts: int) -> None:
        rows = tape.select(*TAPE_COLUMNS, F.lit(None).cast("timestamp").alias("_set_at"), F.lit(None).cast("bigint").alias("_set_by"),
                           F.lit(None).cast(_CHANGES).alias("_changes"), F.lit(0).alias("_place"), _part(parts, BLOCK).alias("_part"))
        self._write_parts(rows.hint("rebalance", "_part"))
        filled = [r[0] for r in rows.select("_part").distinct().collect()]
        self._commit({"version": 0, "parts": parts, "block": BLOCK, "places": {str(p): 0 for p in filled}, "days": {}})

    def _write_parts(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_place", "_part").parquet(f"{self.root}/rows"))

    def _commit(self, state: dict) -> None:
        """Write the state beside the one in use, which stays valid until this one is complete."""
        text = self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(state)).alias("value"))
        text.write.mode("overwrite").text(f"{self.root}/state/{state['version'] % 2}")
        self.state = state

    def _read(self, parts, places: dict | None = None) -> DataFrame:
        places = places or self.state["places"]
        schema = ", ".join(f"{c} {t}" for c, t in self._types()) + f", _changes {_CHANGES}, _place int, _part int"
        paths = [f"{self.root}/rows/_place={places[str(p)]}/_part={p}" for p in parts]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths)

    def _types(self) -> list:
        if not hasattr(self, "_columns"):
            part, place = next(iter(self.state["places"].items()))
            self._columns = self.spark.read.parquet(f"{self.root}/rows/_place={place}/_part={part}").drop("_changes").dtypes
        return self._columns

    @property
    def tape(self) -> DataFrame:
        """The stored tape as it is now."""
        return self._read(self.state["places"]).select(*TAPE_COLUMNS)

    def apply(self, days: dict, events: DataFrame, parts) -> None:
        """Update the tape with the batches of `days`, the oldest first, and log what each changed.

        `days` has the numbers of events and of unmatched events of each day; `events`
        are the matched ones, with their day in `received_on`, and lie in `parts`.
        """
        places, changed = dict(self.state["places"]), {}
        if parts:
            self._write_parts(self._updated(self._read(parts), events))
            places |= {str(p): 1 - places[str(p)] for p in parts}
            steps = self._read(parts, places).select(F.inline("_changes")).groupBy("day").agg(F.count("*"), F.sum("paid"))
            changed = {str(day): (n, paid or 0.0) for day, n, paid in steps.collect()}
        log = dict(self.state["days"])
        for day, (n_events, unmatched) in days.items():
            before, (n, paid) = log.get(day, [0, 0, 0, 0.0]), changed.get(day, (0, 0.0))
            log[day] = [n_events, unmatched, before[2] + n, before[3] + paid]
        self._commit({**self.state, "version": self.state["version"] + 1, "places": places, "days": log})

    @staticmethod
    def _updated(rows: DataFrame, events: DataFrame) -> DataFrame:
        """The rows after all batches, in their other place, with what each day's batch changed."""
        batch = F.struct("received_at", "event_id", "received_on", "pay_date", "paid_amount")
        batches = feed.latest_by_installment(events, "received_on").groupBy(*_KEYS).agg(F.sort_array(F.collect_list(batch)).alias("_batches"))
        named, others = key_sieve.split(rows, events, _KEYS)
        later = F.filter("_batches", lambda e: F.col("_set_at").isNull() | (
            F.struct(e["received_at"], e["event_id"]) > F.struct(F.col("_set_at").alias("received_at"), F.col("_set_by").alias("event_id"))))
        joined = named.join(batches.hint("shuffle_hash"), _KEYS, "left").withColumn("_later", later).drop("_batches")

        def change(e, i):
            before = F.get("_later", i - 1)
            date = F.when(i == 0, F.col("pay_date")).otherwise(before["pay_date"])
            paid = F.when(i == 0, F.col("paid")).otherwise(before["paid_amount"])
            moved = ~(date.eqNullSafe(e["pay_date"]) & paid.eqNullSafe(e["paid_amount"]))
            return F.when(moved, F.struct(e["received_on"].alias("day"), (e["paid_amount"] - paid).alias("paid")))

        last = F.try_element_at("_later", F.lit(-1))
        set_to = {"pay_date": "pay_date", "paid": "paid_amount", "_set_at": "received_at", "_set_by": "event_id"}
        new = {c: F.when(last.isNotNull(), last[value]).otherwise(F.col(c)) for c, value in set_to.items()}
        # The changes are told from the old values, so they are worked out before those are replaced.
        updated = joined.withColumn("_changes", F.array_compact(F.transform("_later", change))).select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns])
        # Even files for each part.
        return (updated.union(others.withColumn("_changes", F.lit(None).cast(_CHANGES)))
                .withColumn("_place", 1 - F.col("_place")).hint("rebalance", "_part"))

    def log(self) -> DataFrame:
        """What each day changed."""
        return self.spark.createDataFrame([(dt.date.fromisoformat(d), *row) for d, row in sorted(self.state["days"].items())], _LOG)


def stored_tape(spark: SparkSession, tables_dir: str, root: str | None = None, parts: int = PARTS) -> TapeStore:
    """The store of a delivered tape, made when there is none; a new delivery gets a store of its own."""
    store = TapeStore(spark, f"{output_root(spark, root, tables_dir)}/stored_tape/{_version(spark, tables_dir, 'installments')}")
    if store.state is None:
        store.create(PortfolioRun(spark, tables_dir).tape, parts)
    return store


def daily_update(spark: SparkSession, tables_dir: str, root: str | None = None, parts: int = PARTS) -> DataFrame:
    """Bring the stored tape up to date with a batch for each day (UTC) on which events arrived, and return the log.

    Days whose events are all in the tape already are skipped.  Events that name no
    installment of the tape go to the table `unmatched`.
    """
    store = stored_tape(spark, tables_dir, root, parts)
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("received_at") / 86400).cast("int"))
    events = feed.payment_feed_dedup(PortfolioRun(spark, tables_dir).table("payment_feed"))
    counts = {str(r[0]): r[1] for r in events.groupBy(day).count().collect()}
    todo = sorted(d for d, n in counts.items() if store.state["days"].get(d, [0])[0] != n)
    if not todo:
        return store.log()
    _write(feed.unmatched_feed_events(events, store.tape), f"{store.root}/unmatched")
    unmatched = spark.read.parquet(f"{store.root}/unmatched")
    lost = {str(r[0]): r[1] for r in unmatched.groupBy(day).count().collect()}
    # Stores made before there were blocks have each installment by itself.
    part = _part_of_event(store.state["parts"], store.state.get("block", 1))
    named = (events.withColumns({"received_on": day, "part": part})
             .where(F.col("received_on").isin([dt.date.fromisoformat(d) for d in todo]))
             .join(unmatched.select("event_id"), "event_id", "left_anti"))
    _write(named, f"{store.root}/events")
    batches = spark.read.parquet(f"{store.root}/events")
    touched = sorted(r[0] for r in batches.select("part").distinct().collect())
    store.apply({d: (counts[d], lost.get(d, 0)) for d in todo}, batches, touched)
    return store.log()
