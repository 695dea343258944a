"""Documents dealt to shards that are even in bytes, tokens and rows.

Documents of equal text form a group and go to one shard together.  Groups are
gathered into a fixed number of items by a hash of the text, and the items are
packed as vectors of bytes, tokens and rows: the largest first, each into the
shard where the dot product of its vector with what the shard still lacks is
highest.  An item that is a large part of a shard is split by a second hash of
the text, and a group that is a large part of one is an item of its own.  Only a
group larger than a whole shard, such as a text copied very often, is split by
doc_id.  The packing works on item totals, whose number does not grow with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.source_mix import WORD
from tapewise.llm.storage import stored

SHARDS = 40
ITEMS = 8192
# An item or group above this part of a shard is split into so many.
SPLIT_ABOVE = 1 / 16
SPLIT_INTO = 64
# What a byte, token and row weigh against each other, each as a part of its total.
IMPORTANCE = (64.0, 1.0, 1.0)


def pack_vectors(vectors: np.ndarray, shards: int, importance=IMPORTANCE) -> np.ndarray:
    """The shard of each row of `vectors`, whose columns are sizes in several dimensions."""
    parts = vectors / np.maximum(vectors.sum(axis=0), 1) * shards * np.sqrt(importance)
    lacking = np.tile(np.sqrt(importance), (shards, 1))
    out = np.zeros(len(parts), np.int32)
    for i in np.argsort(-parts @ np.sqrt(importance), kind="stable"):
        out[i] = np.argmax(lacking @ parts[i])
        lacking[out[i]] -= parts[i]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size, tokens, text_crc32, shard, slot.

    size is the text's UTF-8 bytes plus 16, for the row itself; slots number a
    shard's documents from 0 without a gap.  Null texts count as empty.  Rows that repeat a
    doc_id are dealt like any others.  With fewer items than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "sizes").withColumn("bundle", F.pmod("text_hash", F.lit(ITEMS)).cast("int"))
    totals = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]

    bundles = sizes.groupBy("bundle").agg(*totals).toPandas()
    shard_bytes = float(bundles["bytes"].sum()) / shards
    in_large = F.col("bundle").isin(bundles[bundles["bytes"] > shard_bytes * SPLIT_ABOVE]["bundle"].tolist())
    # At most shards / SPLIT_ABOVE texts.
    large_texts = (sizes.where(in_large).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
                   .where(F.col("bytes") > shard_bytes * SPLIT_ABOVE).toPandas()["text_hash"].tolist())
    is_large = F.col("text_hash").isin(large_texts)
    part = lambda column: F.pmod(F.xxhash64(column), F.lit(SPLIT_INTO))
    sizes = (sizes.withColumn("texts", F.when(is_large, F.col("text_hash")).when(in_large, part("text_hash")).otherwise(0))
             .withColumn("piece", F.when(is_large, part("doc_id")).otherwise(0).cast("int")))

    key = ["bundle", "texts", "piece"]
    items = sizes.groupBy(*key).agg(*totals).orderBy(*key).toPandas()
    # The pieces of a group that fits into a shard are packed as one; they only share the work of numbering.
    fits = items.groupby(["bundle", "texts"])["bytes"].transform("sum") <= shard_bytes
    packed = items.groupby(["bundle", "texts", items["piece"].mask(fits, 0)])
    items["shard"] = pack_vectors(packed[["bytes", "tokens", "rows"]].sum().to_numpy(float), shards)[packed.ngroup()]
    items["first_slot"] = items.groupby("shard")["rows"].cumsum() - items["rows"]
    places = docs.sparkSession.createDataFrame(
        items[[*key, "shard", "first_slot"]], "bundle int, texts long, piece int, shard int, first_slot long")
    # At most SPLIT_INTO rows for each of the shards / SPLIT_ABOVE bundles and texts that can be large, and ITEMS more.
    slot = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "text_crc32")) - 1
    return (sizes.withColumn("n", slot).join(F.broadcast(places), key)
            .select("doc_id", "size", "tokens", "text_crc32", "shard", (F.col("first_slot") + F.col("n")).alias("slot")))
