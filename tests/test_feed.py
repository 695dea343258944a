"""Payment-feed rules on a few made-up events."""

import datetime as dt

import pytest

from tapewise.functions import key_sieve
from tapewise.operators import feed, restated
from tapewise.plans import reports
from tapewise.session import holding

SCHEMA = ("event_id bigint, contract_id string, installment_no int, event_type string, pay_date date, amount double, "
          "source string, received_at timestamp")


def test_latest_event_rules_and_lag(spark):
    t = lambda *a: dt.datetime(*a)
    # Made-up feed events for the test.
    rows = [
        (1, "K", 1, "paid", dt.date(2025, 10, 1), 10.0, "pix", t(2025, 10, 2, 9)),
        (2, "K", 1, "paid", dt.date(2025, 10, 3), 12.0, "pix", t(2025, 10, 2, 9)),   # same time, larger id wins
        (2, "K", 1, "paid", dt.date(2025, 10, 3), 12.0, "pix", t(2025, 10, 2, 9)),   # re-sent copy
        (3, "K", 2, "paid", dt.date(2025, 10, 1), 5.0, "ted", t(2025, 10, 31, 0)),   # 30 days: not late
        (4, "K", 2, "reversed", None, 0.0, "ted", t(2025, 11, 2, 0)),                # reversal wins later
        (5, "K", 3, "paid", dt.date(2025, 10, 1), 7.0, "ted", t(2025, 11, 1, 0)),    # 31 days: late
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r.installment_no: r for r in feed.payment_feed_latest(df).collect()}
    assert (latest[1].event_id, latest[1].paid_amount, latest[1].n_events) == (2, 12.0, 2)
    assert (latest[2].event_type, latest[2].pay_date, latest[2].paid_amount, latest[2].n_events) == ("reversed", None, 0.0, 2)
    late = {r.event_id: r.lag_days for r in feed.late_feed_events(df).collect()}
    assert late == {5: 31}


def test_sieve_keeps_every_named_row_together(spark):
    rows = spark.createDataFrame([(f"K{i}", i % 3) for i in range(300)] + [(None, 1), ("K1", None)], "contract_id string, installment_no int")
    named, others = key_sieve.split(rows, rows.where("contract_id like 'K1%'"), feed.KEYS)
    assert {tuple(r) for r in others.collect()}.isdisjoint((f"K{i}", i % 3) for i in range(300) if str(i)[0] == "1")
    assert others.where("contract_id is null or installment_no is null").count() == 2
    assert named.count() + others.count() == 302 and others.count() > 150


@pytest.mark.parametrize("name", ["payment_feed_merged", "aging_after_feed", "restated_month_ends"])
def test_the_tape_is_not_sorted_to_meet_the_feed(spark, small_dir, name):
    with holding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan


def test_a_month_end_copies_only_rows_that_the_feed_names(spark):
    # A made-up tape of 20 installments, one of them paid late by a made-up event.
    tape = spark.range(20).selectExpr(
        "concat('K', id) as contract_id", "1 as installment_no", "date'2025-01-01' as orig_date", "date'2025-10-01' as due_date",
        "cast(null as date) as pay_date", "10.0D as face", "0.0D as paid", "0.0D as rate", "'P' as product")
    events = spark.createDataFrame([(1, "K7", 1, "paid", dt.date(2025, 10, 9), 10.0, "pix", dt.datetime(2025, 11, 5))], SCHEMA)
    days = ["2025-10-31", "2025-11-30", "2025-12-31"]
    rows = restated._with_payments(tape, events, days).collect()
    assert [(r.known, r.paid) for r in rows if r.contract_id == "K7"] == [(0, 0.0), (1, 10.0), (2, 10.0), (3, 10.0)]
    assert len(rows) == 19 + 4
