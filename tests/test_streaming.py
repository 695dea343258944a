"""Streams: same results as the batch jobs, each row once, across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from tapewise.operators import feed
from tapewise.session import holding
from tapewise.sources.tables import read_table
from tapewise.streaming import feed_stream, tape_stream
from tests.compare import diff, rows_of_spark


def _land(df, folder, key, n_files):
    """Write `df` as `n_files` Parquet files split on `key`, in order, to act as files landing over time."""
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        part = keys[i::n_files]
        df.where(F.col(key).isin(part)).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(n_files)]


def _same(a, b):
    cols, ra = rows_of_spark(a)
    _, rb = rows_of_spark(b.select(*cols))
    assert not diff(ra, rb, cols)


def test_feed_state_stream_restart(spark, small_dir, tmp_path):
    fd = read_table(spark, small_dir, "payment_feed")
    landing = str(tmp_path / "feed")
    _land(fd, landing, "event_id", 3)
    out, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    q = feed_stream.start_feed_state_stream(spark, f"{landing}/part*", out, ck, files_per_batch=1)
    q.awaitTermination()
    # A restart with nothing new must not change the state.
    q = feed_stream.start_feed_state_stream(spark, f"{landing}/part*", out, ck, files_per_batch=1)
    q.awaitTermination()
    _same(feed_stream.feed_state(spark, out), feed.payment_feed_latest(fd))


def _backlog(spark, small_dir, table, key, folder, start):
    """The number of batches in which a new stream takes a backlog of four files."""
    _land(read_table(spark, small_dir, table), f"{folder}/in", key, 4)
    q = start(spark, f"{folder}/in/part*", f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    return len(os.listdir(f"{folder}/ck/commits")) // 2  # each with its checksum


def test_daily_collections_take_a_backlog_in_one_batch(spark, small_dir, tmp_path):
    assert _backlog(spark, small_dir, "payment_feed", "event_id", tmp_path, feed_stream.start_daily_collections_stream) == 1


def test_feed_state_takes_a_backlog_in_one_batch(spark, small_dir, tmp_path):
    assert _backlog(spark, small_dir, "payment_feed", "event_id", tmp_path, feed_stream.start_feed_state_stream) == 1


def test_feed_state_lies_in_few_stores(spark, small_dir, tmp_path):
    with holding(spark, {"spark.sql.shuffle.partitions": "60"}):
        _backlog(spark, small_dir, "payment_feed", "event_id", tmp_path, feed_stream.start_feed_state_stream)
    stores = [name for name in os.listdir(tmp_path / "ck" / "state" / "0") if name.isdigit()]
    assert len(stores) == feed_stream.MAX_STATE_PARTITIONS


def test_tape_files_are_taken_as_a_backlog_in_one_batch(spark, small_dir, tmp_path):
    assert _backlog(spark, small_dir, "tape_lines", "file_name", tmp_path, tape_stream.start_tape_stream) == 1


def test_daily_collections_stream(spark, small_dir, tmp_path):
    fd = read_table(spark, small_dir, "payment_feed")
    landing = str(tmp_path / "feed")
    _land(fd, landing, "event_id", 2)
    out, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    q = feed_stream.start_daily_collections_stream(spark, f"{landing}/part*", out, ck, files_per_batch=1)
    q.awaitTermination()
    want = (feed.payment_feed_dedup(fd).where(F.col("event_type") == "paid").groupBy("pay_date", "source")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")))
    _same(feed_stream.daily_collections(spark, out), want)
