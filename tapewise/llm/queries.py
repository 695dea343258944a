"""Corpus jobs over a tables folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm import (byte_bpe, chat_format, exact_dedup, license_scan, packing, periodic_runs, secret_scan, sharding,
                          shingle_join, source_divergence, source_mix, toxicity, vector_forest)
from tapewise.llm.storage import stored
from tapewise.sources.tables import read_table


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, rank_file()), rank_file())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document; shards have nearly equal bytes."""
    out = sharding.shard_documents(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "tokens")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids as rows of fixed length, with where each document's pieces lie."""
    return packing.packed_rows(read_table(spark, tables_dir, "documents"), rank_file())


def source_mix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return (source_mix.words_taken(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "shards"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    out = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["order"] < len(secret_scan.BASE))
    return out.select(
        "doc_id", *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in secret_scan.BASE],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their 4-word shingles."""
    return shingle_join.shingle_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of each whose id is divisible by 100."""
    return vector_forest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of a language lie apart, and the terms typical of each source."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what a trainer reads in the examples of each conversation."""
    transcript = stored(chat_format.transcripts(conversations), "transcripts")
    return chat_format.conversations_read_back(transcript, chat_format.chat_examples(transcript))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs.periodic_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.col3")).alias("period"), F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
