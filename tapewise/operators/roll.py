"""Roll rates: contract states at past dates and how balances move between buckets.

`contract_snapshots` finds, for each installment, the one date index at which
its state changes (its payment), sums those changes per contract map-side and
expands contracts, not installments, over the dates.  Transitions pair each
contract's consecutive snapshots with `lead` over its few rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import buckets
from tapewise.schema import BUCKETS, CLOSED_BUCKET, OPEN_THRESHOLD, SETTLEMENT_TOLERANCE

ROLL_LABELS = [CLOSED_BUCKET] + BUCKETS
TREND_MEASURES = [
    ("new_delinquency", "current", "d1_30"),
    ("roll_30_60", "d1_30", "d31_60"),
    ("roll_60_90", "d31_60", "d61_90"),
    ("roll_90_120", "d61_90", "d91_120"),
]


def _to_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def _month_end(month: int) -> _dt.date:
    """Last day of a month counted from year 0 (year * 12 + month - 1)."""
    return _dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) - _dt.timedelta(days=1)


def _month(d: _dt.date) -> int:
    return d.year * 12 + d.month - 1


def month_ends(first, last) -> list[_dt.date]:
    """Every month-end from the month of `first` to the month of `last`."""
    return [_month_end(m) for m in range(_month(_to_date(first)), _month(_to_date(last)) + 1)]


def roll_dates(as_of, months: int = 6) -> list[_dt.date]:
    """`as_of` and the last day of each of the `months` previous months, ascending."""
    month = _month(_to_date(as_of))
    return [_month_end(m) for m in range(month - months, month)] + [_to_date(as_of)]


def _dates_before(d, sorted_dates) -> F.Column:
    """Number of `sorted_dates` strictly before `d`, as a binary search of comparisons."""
    lits = [F.to_date(F.lit(x.isoformat())) for x in sorted_dates]

    def search(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(lits[mid] < d, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(sorted_dates))


def contract_snapshots(portfolio: DataFrame, dates) -> DataFrame:
    """Per date and open contract: worst delay, balance and bucket.

    For each date, rows without a due date leave, the state rules run with that
    date, and rows with balance above 0.01 of a non-null contract are kept.
    Columns: snapshot_date, snapshot_idx, contract_id, max_dpd, balance, bucket.

    Rows are not evaluated at every date.  With `k` = the number of dates before
    a row's payment, the row is unpaid (balance = face) at date indexes below
    `k` and paid from `k` on, so it changes at most once.  Per contract and `k`
    the rows are summed map-side; then, over the contract's few distinct `k`,
    a running sum gives the balance and a suffix (unpaid rows) and prefix (rows
    still open after payment) minimum give the earliest open due date, whose
    delay is the contract's worst.  Only contracts x dates are expanded.
    """
    ds = sorted(_to_date(d) for d in dates)
    n = len(ds)
    arr = F.array(*[F.to_date(F.lit(d.isoformat())) for d in ds])
    rows = portfolio.where(F.col("due_date").isNotNull() & F.col("contract_id").isNotNull())
    # Index of the first date on or after the payment; n when unpaid through the last date.
    k = F.when(F.col("pay_date").isNull(), F.lit(n)).otherwise(_dates_before(F.col("pay_date"), ds))
    settled = F.coalesce(F.col("paid") >= F.col("curve") - SETTLEMENT_TOLERANCE, F.lit(False))
    after = F.when(settled, F.lit(0.0)).otherwise(F.greatest(F.col("face") - F.col("paid"), F.lit(0.0)))
    before_open = F.col("face") > OPEN_THRESHOLD
    after_open = after > OPEN_THRESHOLD
    c_before = F.when(before_open, F.col("face")).otherwise(F.lit(0.0))
    c_after = F.when(after_open, after).otherwise(F.lit(0.0))
    ev = rows.select("contract_id", F.inline(F.array(
        F.struct(F.lit(0).alias("k"), c_before.alias("d_bal"), F.lit(None).cast("date").alias("due_unpaid"),
                 F.lit(None).cast("date").alias("due_paid")),
        F.struct(k.alias("k"), (c_after - c_before).alias("d_bal"),
                 F.when(before_open, F.col("due_date")).alias("due_unpaid"),
                 F.when(after_open, F.col("due_date")).alias("due_paid")))))
    per_k = ev.where(F.col("k") <= n).groupBy("contract_id", "k").agg(
        F.sum("d_bal").alias("d_bal"), F.min("due_unpaid").alias("due_unpaid"), F.min("due_paid").alias("due_paid"))
    w = Window.partitionBy("contract_id").orderBy("k")
    spans = per_k.select(
        "contract_id", "k",
        F.lead("k", 1, n).over(w).alias("k_next"),
        F.sum("d_bal").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
        F.min("due_unpaid").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("min_unpaid"),
        F.min("due_paid").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("min_paid"),
    ).where(F.col("k") < n)
    per_date = spans.select(
        "contract_id", "balance", F.least("min_unpaid", "min_paid").alias("min_due"),
        F.explode(F.sequence(F.col("k"), F.col("k_next") - 1)).alias("snapshot_idx"))
    per_date = per_date.where(F.col("min_due").isNotNull()).withColumn(
        "snapshot_date", F.element_at(arr, F.col("snapshot_idx") + 1))
    out = per_date.select("snapshot_date", "snapshot_idx", "contract_id",
                          F.datediff("snapshot_date", "min_due").alias("max_dpd"), "balance")
    return out.withColumn("bucket", buckets.bucket(F.col("max_dpd")))


def roll_transitions(snapshots: DataFrame, dates) -> DataFrame:
    """Balance moving from each bucket to each bucket between consecutive snapshots.

    A contract open at the earlier date and absent at the later one goes to
    `closed`.  Amounts are the starting balances; pct is the share of the
    period's from-bucket.
    """
    ds = sorted(_to_date(d) for d in dates)
    arr = F.array(*[F.to_date(F.lit(d.isoformat())) for d in ds])
    w = Window.partitionBy("contract_id").orderBy("snapshot_idx")
    nxt_idx, nxt_bucket = F.lead("snapshot_idx").over(w), F.lead("bucket").over(w)
    moves = snapshots.select(
        "snapshot_idx", F.col("bucket").alias("from_bucket"), "balance",
        F.when(nxt_idx == F.col("snapshot_idx") + 1, nxt_bucket).otherwise(F.lit(CLOSED_BUCKET)).alias("to_bucket"),
    ).where(F.col("snapshot_idx") < len(ds) - 1)
    agg = moves.groupBy("snapshot_idx", "from_bucket", "to_bucket").agg(F.sum("balance").alias("amount"))
    share = F.sum("amount").over(Window.partitionBy("snapshot_idx", "from_bucket"))
    return agg.select(
        F.element_at(arr, F.col("snapshot_idx") + 1).alias("from_date"),
        F.element_at(arr, F.col("snapshot_idx") + 2).alias("to_date"),
        "from_bucket", "to_bucket", "amount",
        F.when(share > 0, F.col("amount") * 100.0 / share).otherwise(F.lit(0.0)).alias("pct"))


def roll_trend(transitions: DataFrame, wide: bool = False) -> DataFrame:
    """Four headline roll rates per period, one row for each or, with `wide`, one column; an absent move is 0."""
    aggs = [F.coalesce(F.sum(F.when((F.col("from_bucket") == a) & (F.col("to_bucket") == b), F.col("pct"))),
                       F.lit(0.0)).alias(name) for name, a, b in TREND_MEASURES]
    rates = transitions.groupBy("from_date", "to_date").agg(*aggs)
    return rates if wide else rates.unpivot(["from_date", "to_date"], [m[0] for m in TREND_MEASURES], "measure", "pct")


def roll_matrix_latest(transitions: DataFrame) -> DataFrame:
    """From x to percentages of the most recent period, `closed` first, gaps 0."""
    last = transitions.select(F.max("to_date")).scalar()
    latest = transitions.where(F.col("to_date") == last)
    wide = latest.groupBy("from_bucket").pivot("to_bucket", ROLL_LABELS).agg(F.sum("pct")).fillna(0.0, subset=ROLL_LABELS)
    return wide.select("from_bucket", *ROLL_LABELS).orderBy(buckets.bucket_order(F.col("from_bucket")))


def cure_rates(transitions: DataFrame) -> DataFrame:
    """Share of each delinquent bucket's starting balance that returns to current or closes."""
    cured = F.col("to_bucket").isin("current", CLOSED_BUCKET)
    agg = (transitions.where(F.col("from_bucket") != "current")
           .groupBy("from_date", "to_date", "from_bucket")
           .agg(F.sum("amount").alias("start_balance"),
                F.coalesce(F.sum(F.when(cured, F.col("amount"))), F.lit(0.0)).alias("cured")))
    return agg.select("from_date", "to_date", "from_bucket", "start_balance", "cured",
                      F.when(F.col("start_balance") > 0, F.col("cured") * 100.0 / F.col("start_balance"))
                      .otherwise(F.lit(0.0)).alias("cure_pct"))


def balance_history(snapshots: DataFrame) -> DataFrame:
    """Open contracts and balance per snapshot date and bucket."""
    return snapshots.groupBy("snapshot_date", "bucket").agg(F.count(F.lit(1)).alias("contracts"),
                                                            F.sum("balance").alias("balance"))


def markov_roll_forecast(transitions: DataFrame, start: DataFrame, steps: int = 12) -> DataFrame:
    """Balance by bucket `steps` months ahead under the average observed roll matrix.

    P(a, b) is the amount moved from a to b over all periods divided by the
    amount leaving a; closed and buckets never seen as a from-bucket keep their
    balance.  `start` has columns bucket and balance (the contracts at the
    reference date).  The 10 x 10 matrix and the vector are folded on one row
    with higher-order functions.
    """
    n = len(ROLL_LABELS)
    idx = F.array_position(F.array(*[F.lit(x) for x in ROLL_LABELS]), F.col("_lbl")) - 1
    moved = transitions.groupBy(F.col("from_bucket").alias("_lbl"), "to_bucket").agg(F.sum("amount").alias("amt"))
    out_of = F.sum("amt").over(Window.partitionBy("_lbl"))
    p = moved.select(idx.alias("a"), F.col("to_bucket").alias("_to"), (F.col("amt") / out_of).alias("p"),
                     (out_of > 0).alias("ok")).where("ok")
    p = p.select("a", F.col("_to").alias("_lbl"), "p").select("a", idx.alias("b"), "p")
    p_arr = p.agg(F.collect_list(F.struct("a", "b", "p"))).scalar()
    v0 = start.groupBy(F.col("bucket").alias("_lbl")).agg(F.sum("balance").alias("bal")).select(
        idx.alias("i"), "bal")
    v0_arr = v0.agg(F.collect_list(F.struct("i", "bal"))).scalar()
    one = transitions.sparkSession.range(1).select(p_arr.alias("p"), v0_arr.alias("v0"))
    one = one.select(
        F.expr("map_from_entries(transform(coalesce(p, array()), e -> struct(e.a * 100 + e.b, e.p)))").alias("pm"),
        F.expr("array_distinct(transform(coalesce(p, array()), e -> e.a))").alias("seen"),
        F.expr(f"transform(sequence(0, {n - 1}), b -> aggregate(filter(coalesce(v0, array()), e -> e.i = b), 0D, "
               f"(acc, e) -> acc + e.bal))").alias("v"))
    prob = "IF(array_contains(seen, a), coalesce(pm[a * 100 + b], 0D), IF(a = b, 1D, 0D))"
    nxt = f"transform(sequence(0, {n - 1}), b -> aggregate(sequence(0, {n - 1}), 0D, (acc, a) -> acc + s.v[a] * {prob}))"
    fold = (f"aggregate(sequence(1, {steps}), named_struct('v', v, 'hist', array(v)), (s, k) -> "
            f"aggregate(array({nxt}), s, (s2, vn) -> named_struct('v', vn, 'hist', concat(s2.hist, array(vn))))).hist")
    hist = one.select(F.posexplode(F.expr(fold)).alias("step", "vec")).where(F.col("step") >= 1)
    labels = F.array(*[F.lit(x) for x in ROLL_LABELS])
    return hist.select("step", F.posexplode("vec").alias("i", "balance")).select(
        F.col("step").cast("int"), F.element_at(labels, F.col("i") + 1).alias("bucket"), "balance")
