"""Session settings and the shared work folder for stored outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution coalesces small
# shuffles, splits skewed join partitions and turns small joins into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tapewise", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def holding(spark: SparkSession, conf: dict) -> Iterator[None]:
    """Run or start a query under `conf`; the session then has its own settings again."""
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared folder stored outputs and stream checkpoints go below.

    This is the cluster's checkpoint folder: `spark.checkpoint.dir`, or the
    folder given to `setCheckpointDir`.  Without one, a session on a single
    machine uses a folder inside its warehouse, and a cluster raises an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and (own := spark.sparkContext.getCheckpointDir()):
        # Spark makes a new folder for each session inside the one it was given.
        d = own.rstrip("/").rsplit("/", 1)[0]
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tapewise_work"
    return d.rstrip("/")
