"""From a table of documents to token ids for training.

Toxic documents go first, then exact and near copies; the sources of what is
left are mixed by weight, and the mix is encoded.  Each stage is written to the
shared work folder and read back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm import byte_bpe, exact_dedup, shingle_join, source_mix, toxicity
from tapewise.llm.queries import rank_file
from tapewise.llm.storage import stored
from tapewise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that do not score as toxic, learned from the labels table."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its 5-word shingles."""
    return shingle_join.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources by weight; a document taken in parts or repeatedly has a row for each pass."""
    return source_mix.mixed_documents(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text of the mix: doc_id, n_tokens, ids."""
    return (byte_bpe.encode_documents(docs, rank_file())
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("without_toxic", without_toxic),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
