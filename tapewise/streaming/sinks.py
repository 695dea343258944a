"""Batch-keyed table sinks for `foreachBatch`, reading them back, and how much a batch takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

BATCH_COL = "_batch"
# Input of a batch: every batch has a fixed cost, so a backlog of many small files is taken in few of them.
BATCH_BYTES = 1 << 30


def in_batches(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """Let each batch take `files_per_batch` files, or by default as many as `BATCH_BYTES` hold."""
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to `<path>/_batch=<id>`, replacing a previous attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by the batches of a stream."""
    return spark.read.parquet(path).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (for streams that emit updated rows)."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != BATCH_COL]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("_r"))
    return latest.select("_r.*")


def single_path_glob(path: str) -> str:
    """A glob matching exactly `path`, so the file stream source accepts a single file or folder."""
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"
