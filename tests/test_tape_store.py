"""The stored tape follows the feed day by day, and a stopped batch costs nothing."""

import pytest
from pyspark.sql import functions as F

from tapewise.operators import feed
from tapewise.plans import tape_store
from tapewise.sources.tables import read_table, read_tape
from tests.compare import diff, rows_of_spark


def _same(a, b):
    cols, rows = rows_of_spark(a)
    assert not diff(rows, rows_of_spark(b.select(*cols))[1], cols)


def test_daily_batches_survive_a_stop_and_leave_other_parts_alone(spark, odd_dir, tmp_path, monkeypatch):
    tables, root = str(tmp_path / "tables"), tmp_path / "out"
    tape = read_tape(spark, odd_dir)
    tape.write.parquet(f"{tables}/installments.parquet")
    events = read_table(spark, odd_dir, "payment_feed")

    def deliver(upto):
        events.where(F.col("received_at") < upto).write.mode("overwrite").parquet(f"{tables}/payment_feed.parquet")

    files = lambda: {str(f): f.stat().st_mtime_ns for f in root.rglob("_part=*/*.parquet")}
    run = lambda: tape_store.daily_update(spark, tables, root=str(root), parts=64)
    deliver("2025-10-02")
    commit = tape_store.TapeStore._commit

    def stops(store, state):
        if state["version"] == 1:
            raise RuntimeError("stopped")
        commit(store, state)

    monkeypatch.setattr(tape_store.TapeStore, "_commit", stops)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(tape_store.TapeStore, "_commit", commit)
    _same(tape_store.stored_tape(spark, tables, root=str(root)).tape, tape)
    first = {r["received_on"]: r for r in run().collect()}
    assert len(first) == 1 and all(r["changed_rows"] > 0 for r in first.values())
    before = files()
    assert {r["received_on"]: r for r in run().collect()} == first and files() == before

    deliver("2025-10-03")
    second = {r["received_on"]: r for r in run().collect()}
    assert len(second) == 2 and first.items() <= second.items()
    assert before.items() & files().items()
    assert len(files()) <= 2 * 64
    arrived = read_table(spark, tables, "payment_feed")
    _same(tape_store.stored_tape(spark, tables, root=str(root)).tape,
          feed.payment_feed_upsert(tape, feed.payment_feed_latest(arrived)))


def test_all_days_since_the_last_update_are_taken_at_once(spark, small_dir, tmp_path):
    days = tape_store.daily_update(spark, small_dir, root=str(tmp_path), parts=4)
    assert days.count() > 50
    assert tape_store.stored_tape(spark, small_dir, root=str(tmp_path)).state["version"] == 1


def test_days_taken_at_once_are_logged_as_days_taken_one_by_one(spark, odd_dir, tmp_path):
    tables = str(tmp_path / "tables")
    read_tape(spark, odd_dir).write.parquet(f"{tables}/installments.parquet")
    for upto in ("2025-10-02", "2025-10-03", "2025-10-04"):
        (read_table(spark, odd_dir, "payment_feed").where(F.col("received_at") < upto)
         .write.mode("overwrite").parquet(f"{tables}/payment_feed.parquet"))
        one_by_one = tape_store.daily_update(spark, tables, root=str(tmp_path / "days"), parts=4)
    _same(tape_store.daily_update(spark, tables, root=str(tmp_path / "once"), parts=4), one_by_one)


def test_installments_of_a_contract_are_stored_together(spark, tmp_path):
    # Contracts made up for the test: the usual ones have a few installments, one has very many.
    rows = spark.range(2000).selectExpr("if(id < 1000, concat('K', id div 10), 'LONG') contract_id", "cast(id % 1000 as int) installment_no", "id row_seq")
    parts = rows.withColumn("part", tape_store._part(16, tape_store.BLOCK)).groupBy("contract_id").agg(F.count_distinct("part").alias("n"))
    found = {r["contract_id"]: r["n"] for r in parts.collect()}
    assert found.pop("LONG") > 4
    assert sum(n > 1 for n in found.values()) < len(found) / 4
