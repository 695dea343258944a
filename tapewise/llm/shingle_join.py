"""Documents linked by the Jaccard similarity of their word shingles.

The join works on a matrix of shingles and groups instead of single documents:

1. Documents of equal shingle sets become one class.
2. Similar classes are partitioned into groups.  Min-hashes name likely
   neighbours, each is compared with one leader, and what links forms a group.
3. Each group stores the union of its members' rarest shingles.  A document
   that links to another shares one of its rarest shingles with it, so a group
   whose union holds none of them has no overlap worth a look.
4. Only groups that pass this bound are opened.  Sketches of their members bound
   how much two sets differ, and the texts of what is left are compared.

Members of one group are connected already, so however large a group of near
copies is, the join never looks at all its pairs.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.llm.components import components
from tapewise.llm.storage import discard, stored

# Leaders that each document is compared with while groups form.
LEADERS = 6
# Counters that say how common shingles are; their number does not grow with the corpus.
COUNTERS = 1 << 16
# Bits of a set's sketch, in words of 64.
SKETCH_WORDS = 8
# Words of a text handled at once, so that a very long text needs little memory.
WORD_RUN = 100_000

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
LEADER_FACTORS = _random.integers(0, 1 << 63, LEADERS, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hashes(data: bytes, words: int) -> np.ndarray:
    """64-bit hashes of each run of `words` words in `data`, which has single spaces."""
    raw = np.frombuffer(data, np.uint8)
    length = max(1 << 16, 1 << len(raw).bit_length())
    spaces = np.flatnonzero(raw == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(raw))
    words = min(words, len(starts))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[raw] * _powers(int(BASE), length)[:len(raw)]))
    starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    out = (sums[ends] - sums[starts]) * _powers(int(INVERSE_BASE), length)[starts]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of `words` words; fewer words are one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = range(0, max(1, len(found) - words + 1), WORD_RUN)
    return np.unique(np.concatenate([_hashes(b" ".join(found[i:i + WORD_RUN + words - 1]), words) for i in runs]))


def is_link(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least `percent` of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the corpus fall to each counter."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 500):
                found = [_counter(shingles(text, words)) for text in batch["text"].iloc[i:i + 500]]
                total += np.bincount(np.concatenate(found), minlength=COUNTERS)
        yield pd.DataFrame({"counter": np.arange(COUNTERS), "n": total})

    rows = (docs.select("text").mapInPandas(count, "counter int, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(COUNTERS, np.int64)
    out[rows["counter"]] = rows["n"]
    return out


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(48)).astype(np.int64)


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, digest of the set, leads (its min-hashes), rare, sketch, common and spread.

    `rare` are the set's rarest shingles, so many that any set linked to this one
    holds at least one of them.  All sets rank shingles by the same counters,
    then by hash.  Each bit of the sketch is the parity of the shingles that fall
    to it, so sketches differ in no more bits than their sets in shingles.
    `common` says how common the rare shingles are: in a group of edited copies,
    most of all for the text that has the fewest edits of its own.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    bits = 64 * SKETCH_WORDS
    columns = ["n_shingles", "digest", "leads", "rare", "sketch", "common", "spread"]

    def row(text):
        found = shingles(text, words)
        if not len(found):
            return 0, None, [], [], [], 0.0, None
        known = counts.value[_counter(found)]
        order = np.lexsort((found, known))
        most_absent = len(found) - -(-percent * len(found) // 100)
        return (len(found), blake2b(found.tobytes(), digest_size=16).digest(),
                [int((found * f).min()) >> 1 for f in LEADER_FACTORS],
                found[order[:most_absent + 1]].view(np.int64),
                np.packbits(np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64),
                float(known[order[:most_absent + 1]].mean()), spread(found))

    def describe(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i:i + 500]
                rows = pd.DataFrame([row(t) for t in some["text"]], columns=columns)
                yield pd.concat([some["doc_id"].reset_index(drop=True), rows], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, digest binary, "
                  "leads array<long>, rare array<long>, sketch array<long>, common double, spread binary")


def spread(found: np.ndarray) -> bytes:
    """How many shingles of a set fall to each of its counters, about four to each; at most 255 count."""
    counters = 1 << max(6, (len(found) // 4).bit_length())
    return np.minimum(np.bincount((found & np.uint64(counters - 1)).astype(np.int64), minlength=counters), 255).astype(np.uint8).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in one of two sets only, from their spreads."""
    x, y = sorted((np.frombuffer(s, np.uint8).astype(np.int64) for s in (a, b)), key=len)
    # A counter of the shorter spread holds what falls to several of the longer one.
    return int(np.abs(x - y.reshape(-1, len(x)).sum(axis=0)).sum())


def may_link(both, differ, percent: int):
    """Whether two sets can link that have `both` shingles together and differ in at least `differ`.

    Sets of n and m shingles that differ in d have a similarity of (n + m - d) / (n + m + d).
    """
    return (both - differ) * 100 >= (both + differ) * percent


def plausible(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) of doc_ids that may link by the spreads of their sets, much shorter than their texts."""
    end = lambda c: classes.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("spread").alias(f"spread_{c}"))

    def compare(batches):
        for batch in batches:
            both = batch["n_a"] + batch["n_b"]
            differ = np.array([least_difference(a, b) for a, b in zip(batch["spread_a"], batch["spread_b"])], np.int64)
            yield batch.loc[may_link(both, differ, percent), ["a", "b"]]

    return pairs.join(end("a"), "a").join(end("b"), "b").mapInPandas(compare, pairs.select("a", "b").schema)


def confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The `pairs` (a, b) of doc_ids whose texts link."""
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(named, "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches):
        known = lru_cache(maxsize=64)(lambda text: shingles(text, words))
        for batch in batches:
            links = [is_link(known(a), known(b), percent) for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[links, ["a", "b"]]

    return both.mapInPandas(compare, pairs.select("a", "b").schema)


def shingle_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id.

    Words are split at ASCII white space, A-Z count as a-z, and a set holds the
    distinct runs of `words` words; a shorter text is one run.  Documents link
    when the intersection of their sets is at least `percent` of the union, and
    component_id is the least doc_id that links lead to.

    Null and blank texts have empty sets and link to nothing.  Rows that repeat
    a doc_id share its links.  A row without a doc_id takes the component of
    documents with the same set, if any, else null.
    """
    described = stored(shingle_sets(docs, words, percent), "shingle-sets")
    firsts = stored(described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                    .where("doc_id is not null"), "set-firsts")
    classes = stored(described.join(firsts, ["digest", "doc_id"], "left_semi").dropDuplicates(["digest", "doc_id"])
                     .withColumnRenamed("n_shingles", "n"), "shingle-classes")
    sets = stored(described.select("doc_id", "n_shingles", "digest"), "set-digests")
    discard(described)
    alike = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent

    # The least edited copy leads for every other min-hash, and documents chosen by a hash for the rest.
    near = classes.select("doc_id", "n", "common", F.posexplode("leads").alias("turn", "lead"))
    first = F.struct(F.when(F.col("turn") % 2 == 0, -F.col("common")), F.xxhash64("doc_id", "turn"),
                     F.col("doc_id").alias("b"), F.col("n").alias("m"))
    leaders = (near.groupBy("turn", "lead")
               .agg(F.min(first).alias("x"), F.count("*").alias("followers"))
               .where("followers > 1").select("turn", "lead", "x.b", "x.m"))
    pairs = (near.join(leaders, ["turn", "lead"]).where((F.col("doc_id") != F.col("b")) & alike(F.col("n"), F.col("m")))
             .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())
    pairs = stored(plausible(classes, pairs, percent), "leader-pairs")
    leader_links = stored(confirmed(docs, pairs, words, percent), "leader-links")
    discard(pairs)
    groups = components(leader_links)

    members = (classes.join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("doc_id", "n", F.coalesce("component", "doc_id").alias("group"), F.explode("rare").alias("shingle")))
    unions = members.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    sketches = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
    opened = stored(members.join(unions.where("least < most").select("shingle"), "shingle")
                    .join(classes.select("doc_id", *[F.col("sketch")[i].alias(c) for i, c in enumerate(sketches)]), "doc_id"),
                    "opened-groups")
    other = opened.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "group", *sketches)])
    differ = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in sketches)
    pairs = (opened.join(other, "shingle")
             .where((F.col("group") < F.col("other_group")) & alike(F.col("n"), F.col("other_n"))
                    & may_link(F.col("n") + F.col("other_n"), differ, percent))
             .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct())
    pairs = stored(plausible(classes, pairs, percent), "opened-pairs")
    discard(opened, groups)
    links = stored(leader_links.union(confirmed(docs, pairs, words, percent)), "links")
    discard(pairs, leader_links)
    found = components(links)
    discard(links, classes)

    same_set = firsts.select(F.col("digest").alias("set"), F.col("doc_id").alias("first"))
    return (sets.select("doc_id", "n_shingles", "digest").join(same_set, F.col("digest") == F.col("set"), "left")
            .join(found, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each component, the one with the least doc_id; all columns stay.

    Documents without a doc_id, which is a number, take part under one made of their text.
    """
    # Made-up ids are the largest, so that a document with an id of its own stays first.
    own = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 3) + F.lit(3 << 61)).cast("long")
    named = docs.select(own.alias("doc_id"), "text")
    dropped = stored(shingle_groups(named, words, percent).where("doc_id != component_id")
                     .select(F.col("doc_id").alias("dropped_id")).distinct(), "near-copies")
    return docs.join(dropped, own == F.col("dropped_id"), "left_anti")
