"""Reading the Parquet tables a portfolio run works on.

A tables folder holds one Parquet dataset per table: `installments`,
`tape_lines`, `payment_feed`, `holidays`, `haircuts` and `provisions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewise.schema import TAPE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    A small table stored as a single row group would otherwise run its map
    stages on one core; worth it for text-heavy inputs such as raw tape lines.
    A large input already has many partitions and is returned unchanged.  The
    round-robin split does not depend on any key, so a hot key cannot
    concentrate in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Hashing a unique key spreads rows evenly without the sort a round-robin split needs.
    return df.repartition(cores, key) if key else df.repartition(cores)


def read_tape(spark: SparkSession, tables_dir: str, name: str = "installments") -> DataFrame:
    """The clean installment tape, in its canonical column order; columns it was delivered without stay absent."""
    tape = read_table(spark, tables_dir, name)
    return tape.select(*[c for c in TAPE_COLUMNS if c in tape.columns])
