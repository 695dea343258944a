"""Ingest uploaded tape files continuously as they land.

The source is a folder (or glob) of Parquet files of raw tape lines with the
`tape_lines` schema.  The lines of one tape file may lie in several of them and
arrive in any order: header lines are kept, and lines whose header has not
landed yet wait for it.  Each line is then parsed once, with its own header, by
the same code as the batch loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.sources import tape_files
from tapewise.streaming.sinks import BATCH_COL, in_batches, read_appended, write_batch

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def _with_layouts(batch: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame]:
    """The data lines to look at in this batch, and the layout of every file whose header has landed.

    Keeps new headers in `<out>/headers` and the lines without one in
    `<out>/waiting`.  A repeated batch reads only what earlier batches kept.
    """
    spark = batch.sparkSession
    headers = batch.where("line_no = 1").dropDuplicates(["file_name"])
    lines = batch.where("line_no > 1")
    write_batch(headers, f"{out}/headers", batch_id)
    kept = spark.read.schema(LINES_SCHEMA).parquet(f"{out}/headers").where(F.col(BATCH_COL) <= batch_id)
    known = tape_files.file_layouts(kept.drop(BATCH_COL).dropDuplicates(["file_name"]))
    write_batch(known, f"{out}/layouts", batch_id)
    # One row per file.
    layouts = F.broadcast(spark.read.schema(known.schema).parquet(f"{out}/layouts/{BATCH_COL}={batch_id}"))
    if batch_id > 0:
        lines = lines.union(spark.read.schema(LINES_SCHEMA).parquet(f"{out}/waiting/{BATCH_COL}={batch_id - 1}"))
    write_batch(lines.join(layouts, "file_name", "left_anti").select(batch.columns), f"{out}/waiting", batch_id)
    return lines, layouts


def start_tape_stream(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Start the ingest stream: clean rows to `<out>/tape`, over-long lines to `<out>/quarantine`."""
    arriving = in_batches(spark.readStream.schema(LINES_SCHEMA), files_per_batch).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, layouts = _with_layouts(batch, batch_id, out)
        write_batch(tape_files.quarantine_bad_lines(lines, layouts=layouts), f"{out}/quarantine", batch_id)
        write_batch(tape_files.ingest_tape_lines(lines, layouts=layouts), f"{out}/tape", batch_id)

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_tape(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/tape")
