"""Running the streams to completion over a tables folder, as reports.

Each run keeps its checkpoint and output in the shared checkpoint folder, keyed
by the input folder, so running again resumes from the committed offsets
instead of reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewise.plans.jobs import output_root
from tapewise.sources.tables import table_path
from tapewise.streaming import feed_stream, tape_stream
from tapewise.streaming.sinks import single_path_glob


def _paths(spark, tables_dir, name):
    base = f"{output_root(spark, None, tables_dir)}/streams/{name}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_tape_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, tables_dir, "tape_ingest")
    q = tape_stream.start_tape_stream(spark, single_path_glob(table_path(tables_dir, "tape_lines")), out, ck)
    q.awaitTermination()
    return tape_stream.ingested_tape(spark, out)


def feed_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, tables_dir, "feed_state")
    q = feed_stream.start_feed_state_stream(spark, single_path_glob(table_path(tables_dir, "payment_feed")), out, ck)
    q.awaitTermination()
    return feed_stream.feed_state(spark, out)


def daily_collections_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, tables_dir, "daily_collections")
    q = feed_stream.start_daily_collections_stream(
        spark, single_path_glob(table_path(tables_dir, "payment_feed")), out, ck)
    q.awaitTermination()
    return feed_stream.daily_collections(spark, out)
