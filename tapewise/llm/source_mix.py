"""Mixing sources to target weights in blocks of words.

The words of each source form one long stream, cut into blocks of fixed length.
A source's target says how many blocks it gives in all, and a multinomial draw
deals them out to the shards of the output, so that small sources meet their
targets too and every shard is a mix of its own.  A pseudorandom permutation of
the source's block numbers maps these slots to blocks: a source asked for less
than it has gives a random part of itself, one asked for more repeats whole
passes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.storage import stored

WORD = r"\S+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 128
# Each source's stream is laid out in so many parts, so that no task orders a whole source.
STREAM_PARTS = 1024
# Slots are generated in runs of this many.
SLOT_RUN = 4096
SHUFFLE_ROUNDS = 24
# Blocks of an output shard on average.
SHARD_BLOCKS = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: source, source_size and target, in words.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds `most_repeats` times the
    source's size; what lies above is shared among the others by weight.

    With the sources in order of cap per weight, the capped ones come first.
    A source is capped when its cap is below its part of what the sources
    before it leave, so two running sums find every target at once.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    capped = (totals.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size").cast("double") * most_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = capped.withColumn("share", left / weight_left)
    is_capped = F.col("cap") <= F.col("share") * F.col("weight")
    # The first source below its cap sets the share per weight of all that follow.
    share = F.max(F.when(~is_capped, F.col("share"))).over(everything)
    return level.select("source", "source_size",
                        F.when(is_capped, F.col("cap")).otherwise(share * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, key: Column, rounds: int = SHUFFLE_ROUNDS) -> Column:
    """The place of `index` in a pseudorandom permutation of 0 .. size - 1, chosen by `key`.

    A swap-or-not shuffle: each round pairs the numbers at random and swaps
    each pair or not by a hash of the pair, so any size works without a table.
    """
    def swap_or_not(x, i):
        partner = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.pmod(F.xxhash64(key, i, F.greatest(x, partner)), F.lit(2)) == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of the mix.

    documents: doc_id, text_hash, size, source, source_size, target, one row for each of `docs`.
    pieces: doc_id, text_hash, shard, pass, first_word, n_words, one row for each part of
    a document in a block that the mix takes; words count from 0, passes over a source from 0.

    A null text has no words and a null source is a source of its own.  Texts that
    share a doc_id, or have none, are told apart by text_hash; rows that repeat
    both each have their own words but report them together.
    """
    sizes = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
                   .fillna(0, "size"), "sizes")
    targets = stored(source_targets(sizes), "targets")

    part = F.pmod(F.xxhash64("doc_id"), F.lit(STREAM_PARTS)).alias("part")
    placed = sizes.where("size > 0").select("*", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .select(F.col("source").alias("s"), F.col("part").alias("p"),
                     F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start")))
    within = (Window.partitionBy("source", "part").orderBy("doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    streams = (placed.withColumn("end", F.sum("size").over(within))
               .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
               .withColumn("start", F.col("part_start") + F.col("end") - F.col("size")))
    last = F.col("start") + F.col("size") - 1
    block = F.col("block")
    first_in_block = F.greatest(F.col("start"), block * block_words)
    blocks = (streams.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor(last / block_words))))
        .select("doc_id", "text_hash", F.col("source"), "block", (first_in_block - F.col("start")).alias("first_word"),
                (F.least(last + 1, (block + 1) * block_words) - first_in_block).alias("n_words")))

    n_blocks = F.ceil(F.col("source_size") / block_words)
    runs = (targets.where("source_size > 0")
            .select(F.col("source").alias("slot_source"), n_blocks.alias("n_blocks"),
                    F.least(F.round(F.col("target") * n_blocks / F.col("source_size")).cast("long"),
                            n_blocks * MOST_REPEATS).alias("n_slots"))
            .where("n_slots > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / SLOT_RUN))))
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "slot_source", "run"))
    n_shards = F.ceil(targets.agg(F.sum("target")).scalar() / (block_words * SHARD_BLOCKS))
    slots = (runs.withColumn("slot", F.explode(F.sequence(
        F.col("run") * SLOT_RUN, F.least((F.col("run") + 1) * SLOT_RUN, F.col("n_slots")) - 1)))
        # An even choice of a shard for each slot is a multinomial draw of the source's counts per shard.
        .select("slot_source", F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "slot_source", "slot"), n_shards).alias("shard"),
                F.floor(F.col("slot") / F.col("n_blocks")).cast("int").alias("pass"),
                permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"),
                         F.xxhash64(F.lit(seed), "slot_source")).alias("slot_block")))
    # Slots grow with the words although they start from few rows, so they must not be broadcast.
    pieces = (blocks.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("slot_source")) & (block == F.col("slot_block")))
              .select("doc_id", "text_hash", "shard", "pass", "first_word", "n_words"))
    goal = targets.select(F.col("source").alias("s"), "source_size", "target")
    return sizes.join(goal, F.col("source").eqNullSafe(F.col("s"))).drop("s"), pieces


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source, source_size, target, `taken`, the words the mix takes of it, and `shards`, where to."""
    documents, pieces = mixed_blocks(docs)
    taken = pieces.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.sum("n_words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return documents.join(taken, same, "left").drop("id", "hash", "text_hash").fillna(0, "taken")


def _cut_out(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """(row, text, part) for each of `stretches` (id, hash, parts): a row of `docs` and the words it names.

    A part has first_word and n_words.  White space stays with the word before it.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"))
    words = F.regexp_extract_all(F.col("row")["text"], F.lit(rf"{WORD}\s*"), F.lit(0))
    some = F.slice("words", (F.col("part.first_word") + 1).cast("int"), F.col("part.n_words").cast("int"))
    return (rows.join(stretches, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
            .select("row", words.alias("words"), F.explode("parts").alias("part"))
            .select("row", F.array_join(some, "").alias("text"), "part"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    Blocks of a document that follow one another in the same pass are joined
    again, so each row is an unbroken stretch of its document: one taken whole
    stays whole, and no text has a hole.  Documents that no pass takes are gone.
    """
    _, pieces = mixed_blocks(docs)
    order = Window.partitionBy("doc_id", "text_hash").orderBy("pass", "first_word", "shard")
    follows = (F.lag("pass").over(order) == F.col("pass")) & (F.lag(F.col("first_word") + F.col("n_words")).over(order) == F.col("first_word"))
    stretches = (pieces.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
                 .withColumn("stretch", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("doc_id", "text_hash", "stretch").agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
                 .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
                 .agg(F.collect_list(F.struct("first_word", "n_words")).alias("parts")))
    return _cut_out(docs, stretches).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mixed_shards(docs: DataFrame) -> DataFrame:
    """The mix as shards of blocks: shard, doc_id, source, pass, first_word, text, one row for each document in a block."""
    _, pieces = mixed_blocks(docs)
    parts = (pieces.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.collect_list(F.struct("shard", "pass", "first_word", "n_words")).alias("parts")))
    return _cut_out(docs, parts).select("part.shard", "row.doc_id", "row.source", "part.pass", "part.first_word", "text")
