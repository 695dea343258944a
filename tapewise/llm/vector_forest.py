"""Nearest neighbours of vectors through a forest of hash prefixes.

Each tree names a vector by a long string of bits, one for each side of a
random plane that it lies on, and keeps the strings in a sorted array.  A query
descends to the longest prefix it shares with any string, then ascends all
trees together, one bit at a time, until the strings with the same prefix give
enough candidates.  The candidates' exact distances decide.

Vectors are dealt to blocks of bounded size with a forest each, and the best of
all blocks are merged, so every row is indexed and no task holds a whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.storage import stored

BLOCK_ROWS = 16384
QUERY_ROWS = 32768
TREES = 32
BITS = 63
# Strings to find before the ascent stops, as a part of the block; several trees may find
# the same vector.  Vectors without clusters, whose neighbours are hardly nearer than the
# rest, need this many for a recall above 0.9.
ENOUGH = 1.0


class HashForest:
    """Sorted arrays of hash strings for the rows of `vectors`."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        self.vectors = vectors
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((trees, vectors.shape[1], BITS))
        # Planes through the middle of the vectors split them evenly.
        self.middle = np.median(vectors, axis=0)
        hashes = self.hashes(vectors)
        self.orders = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.orders, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.middle) @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the rows whose strings share the longest prefixes with its own in any tree."""
        hashes = self.hashes(queries)
        first = np.zeros(hashes.shape, np.int64)
        last = np.zeros(hashes.shape, np.int64)
        climbing = np.arange(len(queries))
        for dropped in range(BITS + 1):
            low = hashes[:, climbing] >> dropped << dropped
            for tree, found in enumerate(self.sorted):
                first[tree, climbing] = np.searchsorted(found, low[tree])
                last[tree, climbing] = np.searchsorted(found, low[tree] | ((1 << dropped) - 1), side="right")
            climbing = climbing[(last - first)[:, climbing].sum(axis=0) < enough]
            if not len(climbing):
                break
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.orders, first[:, q], last[:, q]):
                seen[order[a:b]] = True
            yield np.flatnonzero(seen)


def _nearest_in_block(base: pd.DataFrame, queries: pd.DataFrame, neighbours: int):
    """(query_id, vec_id, score) of the best rows of `base` for each query."""
    ids = base["vec_id"].to_numpy()
    # Equal vectors are one entry, which needs only its least ids.
    distinct, entry = np.unique(np.stack(base["vector"]), axis=0, return_inverse=True)
    by_entry = np.lexsort((ids, entry.ravel()))
    starts = np.searchsorted(entry.ravel()[by_entry], np.arange(len(distinct) + 1))
    wanted = np.stack(queries["vector"])
    # Each tree finds a vector once at most, so the second part alone gives enough different ones.
    enough = int(ENOUGH * len(distinct)) + TREES * (neighbours + 1)
    for query_id, query, found in zip(queries["vec_id"], wanted, HashForest(distinct).candidates(wanted, enough)):
        score = np.sqrt(((distinct[found] - query) ** 2).sum(axis=1))
        near = score <= np.partition(score, min(neighbours, len(score) - 1))[min(neighbours, len(score) - 1)]
        rows = [(s, i) for s, e in zip(score[near], found[near])
                for i in ids[by_entry[starts[e]:min(starts[e + 1], starts[e] + neighbours + 1)]] if i != query_id]
        yield from ((query_id, i, s) for s, i in sorted(rows)[:neighbours])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared, one for each vec_id.

    Without an id, a vector, or with null, infinite or only zero components a row takes no part.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest(vectors: DataFrame, is_query, neighbours: int = 10) -> DataFrame:
    """The nearest rows found for each row of `vectors` that the condition `is_query` picks.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    nearest first, ties to the smaller vec_id.  A row is no neighbour of its own
    vec_id, and vectors of other lengths are none either.  Of rows that repeat a
    vec_id the least vector counts.  Fewer rows than `neighbours` are all returned.
    """
    rows = stored(usable(vectors), "vectors")
    queries = rows.where(is_query)
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    n_query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    length = F.size("vector").alias("length")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).alias("query_block")
    all_of = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    key = ["length", "block", "query_block"]

    def search(base, wanted):
        found = _nearest_in_block(base, wanted, neighbours) if len(base) and len(wanted) else []
        return pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])

    found = (rows.select("*", length, block, all_of(n_query_blocks, "query_block")).groupBy(*key)
             .cogroup(queries.select("*", length, all_of(n_blocks, "block"), query_block).groupBy(*key))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
