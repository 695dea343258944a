"""Streams over the servicer payment feed: latest state per installment and daily collections.

Re-sent copies are dropped with a streaming `dropDuplicates` on the event id
(its state keeps every id seen; the feed is too out of order for an event-time
watermark to bound it safely).  Both streams aggregate in update mode and
write the updated rows of each micro-batch; a reader takes each key's row from
the latest batch.  The state lies in RocksDB on the executors' disks, so that it
may outgrow their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.session import holding
from tapewise.streaming.sinks import in_batches, read_latest, write_batch

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("pay_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
STATE_KEYS = ["contract_id", "installment_no"]
COLLECTION_KEYS = ["pay_date", "source"]
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
# Every partition of the state is a store of its own, which takes time and memory to open and commit however little
# it holds.  A stream keeps the number it starts with; on disk, a few stores hold a large state as well as many.
MAX_STATE_PARTITIONS = 24


def _events(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return in_batches(spark.readStream.schema(FEED_SCHEMA), files_per_batch).parquet(source).dropDuplicates(["event_id"])


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A stream keeps the settings that its session has when it starts.
    partitions = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_STATE_PARTITIONS)
    with holding(df.sparkSession, {**STATE_ON_DISK, "spark.sql.shuffle.partitions": str(partitions)}):
        return writer.start()


def start_feed_state_stream(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True):
    """Keep the latest payment state per installment; the winner is the latest received_at, then event id."""
    ev = _events(spark, source, files_per_batch)
    win = F.struct("event_id", "event_type", "pay_date", "amount", "received_at")
    state = ev.groupBy(*STATE_KEYS).agg(F.max_by(win, F.struct("received_at", "event_id")).alias("w"),
                                        F.count(F.lit(1)).alias("n_events"))
    rows = state.select(
        *STATE_KEYS, F.col("w.event_id").alias("event_id"), F.col("w.event_type").alias("event_type"),
        F.when(F.col("w.event_type") == "reversed", F.lit(None).cast("date")).otherwise(F.col("w.pay_date"))
        .alias("pay_date"),
        F.when(F.col("w.event_type") == "reversed", F.lit(0.0)).otherwise(F.col("w.amount")).alias("paid_amount"),
        F.col("w.received_at").alias("received_at"), F.col("n_events").cast("bigint"))
    return _start(rows, out, checkpoint, available_now)


def start_daily_collections_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                   files_per_batch: int | None = None, available_now: bool = True):
    """Running collections per payment date and channel; late events update their day."""
    ev = _events(spark, source, files_per_batch).where(F.col("event_type") == "paid")
    agg = ev.groupBy(*COLLECTION_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                                           F.sum("amount").alias("amount"))
    return _start(agg, out, checkpoint, available_now)


def feed_state(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, STATE_KEYS)


def daily_collections(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, COLLECTION_KEYS)
