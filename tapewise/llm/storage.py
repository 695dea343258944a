"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tapewise.session import work_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the shared work folder and read back.

    Later steps read the table instead of repeating the work behind it, a lost
    executor costs only its own tasks, and Spark knows the table's size when it
    plans the joins that use it.  Every call writes a new folder.
    """
    path = f"{work_dir(df.sparkSession)}/corpus/{name}-{uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
