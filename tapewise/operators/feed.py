"""Servicer payment feed: de-duplication, latest state per installment and merge into the tape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions import key_sieve
from tapewise.schema import TAPE_COLUMNS

KEYS = ["contract_id", "installment_no"]

FEED_COLUMNS = ["event_id", "contract_id", "installment_no", "event_type", "pay_date", "amount", "source",
                "received_at"]
LATEST_COLUMNS = ["contract_id", "installment_no", "event_id", "event_type", "pay_date", "paid_amount",
                  "received_at", "n_events"]


def payment_feed_dedup(feed: DataFrame) -> DataFrame:
    """Each event once: re-sent copies repeat the whole row, so one per event id is kept.

    `dropDuplicates` is an aggregate with a map-side combine, so a burst of
    copies of one event does not reach a single task whole.
    """
    return feed.dropDuplicates(["event_id"]).select(*FEED_COLUMNS)


def latest_by_installment(events: DataFrame, *within: str) -> DataFrame:
    """The winning event per installment (latest received_at, then larger event_id) and the event count.

    `events` holds each event once (see `payment_feed_dedup`).  Columns named in
    `within` come first: each of their values has winners of its own.
    """
    order = F.struct("received_at", "event_id")
    win = F.struct("event_id", "event_type", "pay_date", "amount", "received_at")
    agg = events.groupBy(*within, *KEYS).agg(
        F.max_by(win, order).alias("w"), F.count(F.lit(1)).alias("n_events"))
    return agg.select(
        *within, *KEYS, F.col("w.event_id").alias("event_id"),
        F.col("w.event_type").alias("event_type"),
        F.when(F.col("w.event_type") == "reversed", F.lit(None).cast("date")).otherwise(F.col("w.pay_date"))
        .alias("pay_date"),
        F.when(F.col("w.event_type") == "reversed", F.lit(0.0)).otherwise(F.col("w.amount")).alias("paid_amount"),
        F.col("w.received_at").alias("received_at"), F.col("n_events").cast("bigint"))


def payment_feed_latest(feed: DataFrame) -> DataFrame:
    """Current payment state of every installment named in the feed."""
    return latest_by_installment(payment_feed_dedup(feed))


def payment_feed_upsert(tape: DataFrame, latest: DataFrame) -> DataFrame:
    """The tape with each fed installment's pay_date and paid replaced by its latest feed state.

    Rows match on (contract_id, installment_no), both non-null; repeated tape
    rows of an installment all take the state.  Re-running on the result gives
    the same table.
    """
    lt = latest.select(F.col("contract_id").alias("_f_c"), F.col("installment_no").alias("_f_n"),
                       F.col("pay_date").alias("_f_pay"), F.col("paid_amount").alias("_f_paid"))
    # Most of a tape is not in the feed: those rows are neither shuffled nor sorted.
    named, others = key_sieve.split(tape, latest, KEYS)
    j = named.join(lt.hint("shuffle_hash"), (F.col("contract_id") == F.col("_f_c")) & (F.col("installment_no") == F.col("_f_n")), "left")
    hit = F.col("_f_c").isNotNull()
    return j.select(*[
        (F.when(hit, F.col("_f_pay")).otherwise(F.col("pay_date")).alias("pay_date") if c == "pay_date" else
         F.when(hit, F.col("_f_paid")).otherwise(F.col("paid")).alias("paid") if c == "paid" else F.col(c))
        for c in TAPE_COLUMNS]).union(others.select(*TAPE_COLUMNS))


def unmatched_feed_events(feed: DataFrame, tape: DataFrame) -> DataFrame:
    """Feed events naming an installment that no tape row has (anti-join on the installment key)."""
    keys, _ = key_sieve.split(tape.select(*KEYS), feed, KEYS)
    ev = payment_feed_dedup(feed)
    return ev.join(keys, KEYS, "left_anti").select(
        "event_id", "contract_id", "installment_no", "event_type", "pay_date", "amount", "received_at")


def late_feed_events(feed: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Events received more than `max_lag_days` whole days after their payment date (UTC)."""
    ev = payment_feed_dedup(feed).where(F.col("pay_date").isNotNull())
    secs = F.unix_timestamp("received_at") - F.unix_date("pay_date") * F.lit(86400)
    lag = F.floor(secs / 86400).cast("int")
    return ev.select("event_id", "contract_id", "installment_no", "pay_date", "received_at",
                     lag.alias("lag_days")).where(F.col("lag_days") > max_lag_days)
