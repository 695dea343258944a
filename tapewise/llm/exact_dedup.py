"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, which keeps the cuts of equal
passages equal.  Each chunk gets an identifier, and a text becomes its recipe:
the ordered list of its chunks' identifiers.  Texts are equal when their
recipes are, so comparing documents moves short lists, never long texts.

Identifiers are verified before they are trusted: the distinct chunk texts are
gathered once, and an identifier that stands for two different chunks makes the
run use a wider one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.llm.storage import stored

# A chunk ends with the first full stop after 512 characters, or after 4096 without
# one; the rest of a text is a chunk.
CHUNK = r"(?s).{512}[^.]{0,3584}\.?|.{1,512}"

# White space that is not already one single space.
RAGGED_SPACE = r"[\t-\r]\s*| \s+"

IDENTIFIERS = {
    "64 bits": lambda chunk: F.xxhash64(chunk),
    "256 bits": lambda chunk: F.sha2(chunk, 256),
}


def normalised(text: Column) -> Column:
    """`text` with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), RAGGED_SPACE, " ")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifiers_clash(texts: DataFrame, identify) -> bool:
    """Whether two different chunks of column `text` share an identifier.

    Spark combines repeated chunks before the shuffle, so each distinct chunk
    moves about once and a passage in a third of the documents costs no more.
    """
    distinct = (texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
                .select(identify(F.col("chunk")).alias("id"), "chunk").distinct())
    return not distinct.groupBy("id").count().where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, identifiers: dict = IDENTIFIERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are copies when their texts are equal after `normalised`; the one
    with the smallest doc_id stays.  Null and empty texts are copies of each
    other.  Rows that repeat a doc_id and text count each and stay or go
    together; a null doc_id stays only if no copy has an id.  An empty table
    gives an empty result, and other columns of `docs` are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    identify = next((f for f in identifiers.values() if not identifiers_clash(texts, f)), None)
    if identify is None:
        raise ValueError("different chunks share every kind of identifier")
    recipes = stored(texts.select("doc_id", F.transform(chunks(F.col("text")), identify).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Joining on a digest besides the recipe makes Spark deal out both sides anew, so
    # that adaptive execution can split the documents of a very large group of copies.
    digest = F.xxhash64("recipe").alias("digest")
    return (recipes.select("*", digest).join(groups.select("*", digest), ["digest", "recipe"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each text of `docs`, as `exact_copies` keeps it; all columns stay.

    Of rows that repeat both doc_id and text, any one stays.
    """
    copies = stored(exact_copies(docs).groupBy("doc_id", "text_sha256", "kept").count()
                    .where("not kept or count > 1")
                    .select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_sha256"), "kept"), "copies")
    # An id may be missing or stand for several texts, so the text counts too.
    is_copy = (F.col("doc_id").eqNullSafe(F.col("copy_id"))
               & (F.sha2(normalised(F.col("text")), 256) == F.col("copy_sha256")))
    once = docs.join(copies, is_copy, "left_anti")
    repeated = copies.where("kept")
    if repeated.isEmpty():
        return once
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    again = (docs.join(repeated, is_copy, "left_semi")
             .select(whole, F.col("doc_id").alias("id"), F.sha2(normalised(F.col("text")), 256).alias("sha256"))
             .dropDuplicates(["id", "sha256"]).select("row.*"))
    return once.union(again)
