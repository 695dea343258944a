"""Arrears at month-ends as they were reported at the time, next to what is known since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions import buckets, key_sieve, state
from tapewise.functions.dates import as_date
from tapewise.operators import enrich
from tapewise.operators.feed import payment_feed_dedup
from tapewise.operators.snapshot import selection

_KEYS = ["contract_id", "installment_no"]


def _with_payments(tape: DataFrame, feed: DataFrame, days: list[str]) -> DataFrame:
    """Tape rows with each payment known for them, and `known`, which says when it was.

    A row that the feed may name comes once for each day, with the payment known by
    the end of that day (UTC) and the day's position in `known`, and once more with
    the payment known now, where `known` is the number of days.  The payment of any
    other row never changed: it comes once, and `known` is null.
    """
    event = F.struct("received_at", "event_id", "event_type", F.col("pay_date").alias("day"), "amount")
    by_end_of = lambda day: F.unix_timestamp("received_at") < (F.unix_date(as_date(day)) + 1) * F.lit(86400)
    latest = payment_feed_dedup(feed).groupBy(*_KEYS).agg(
        *[F.max(F.when(by_end_of(day), event)).alias(f"by_{i}") for i, day in enumerate(days)],
        F.max(event).alias(f"by_{len(days)}"))

    def version(i: int):
        e, reversed_ = F.col(f"by_{i}"), F.col(f"by_{i}.event_type") == "reversed"
        return F.struct(
            F.lit(i).alias("known"),
            F.when(e.isNull(), F.col("pay_date")).when(~reversed_, e["day"]).alias("pay_date"),
            F.when(e.isNull(), F.col("paid")).when(reversed_, F.lit(0.0)).otherwise(e["amount"]).alias("paid"))

    fixed = ["contract_id", "orig_date", "due_date", "face", "rate", "product"]
    # Rows that the feed doesn't name stay where they are, next to the others of their contract.
    named, others = key_sieve.split(tape, feed, _KEYS)
    versions = F.inline(F.array(*[version(i) for i in range(len(days) + 1)]))
    return (named.join(latest.hint("shuffle_hash"), _KEYS, "left").select(*fixed, versions)
            .unionByName(others.select(*fixed, F.lit(None).cast("int").alias("known"), "pay_date", "paid")))


def restated_month_ends(tape: DataFrame, feed: DataFrame, calendar: DataFrame, month_ends) -> DataFrame:
    """Per month-end and contract bucket, the open balance as reported then and as restated by all events since.

    The tape is joined with the feed once for all month-ends.  A contract's worst
    delays and balances come from one aggregate with a row for each contract,
    combined before it is shuffled, so that neither the number of month-ends nor a
    large contract adds a join or copies of the tape.
    """
    days = sorted(set(map(str, month_ends)))
    rows = enrich.enrich(_with_payments(tape, feed, days), calendar, terms=False)
    states = [state.state_columns(as_date(day)) for day in days]
    rows = rows.select("contract_id", "known", selection(tape).alias("selected"), *[
        at[c].alias(f"{c}_{i}") for i, at in enumerate(states) for c in ("balance", "dpd")])
    # Both tapes of each month-end: its position, whether it is restated, and the `known` of their payments.
    tapes = [(i, restated, len(days) if restated else i) for i in range(len(days)) for restated in (False, True)]
    within = lambda known: F.col("known").isNull() | (F.col("known") == known)
    contracts = rows.groupBy("contract_id").agg(F.bool_or("selected").alias("selected"), *[
        value for i, restated, known in tapes for value in (
            F.max(F.when(within(known), F.col(f"dpd_{i}"))).alias(f"worst_{i}_{restated}"),
            F.sum(F.when(within(known) & F.col("selected"), F.col(f"balance_{i}"))).alias(f"balance_{i}_{restated}"))])
    sums = contracts.where("selected").select("contract_id", F.inline(F.array(*[F.struct(
        as_date(days[i]).alias("month_end"), F.lit(restated).alias("restated"), F.col(f"worst_{i}_{restated}").alias("worst"),
        F.col(f"balance_{i}_{restated}").alias("balance")) for i, restated, _ in tapes])))
    bucket = buckets.bucket(F.when(F.col("contract_id").isNotNull(), F.col("worst")))
    total = lambda restated: F.coalesce(F.sum(F.when(F.col("restated") == restated, F.col("balance"))), F.lit(0.0))
    return sums.groupBy("month_end", bucket.alias("contract_bucket")).agg(
        total(False).alias("reported"), total(True).alias("restated"))
