"""How the vocabulary of each source differs from the rest of its language.

Every language keeps the terms that enough of its documents use.  A source's
smoothed frequencies of them are compared with those of each other source, and
with the whole language to name the terms that mark it out.

The marking terms come from a dominance skyband.  A term with a higher count in
the source, a lower one in the language and an earlier place in UTF-8 order never
ranks behind another, so a term that k others dominate this way is not among the
first k.  Partitions keep only the terms that fewer than k others dominate, these
skybands merge into one for each source, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.storage import stored

LEAST_DOCUMENTS = 10
MARKING_TERMS = 10
# Frequencies are whole numbers of this unit, and counts are smoothed by PRIOR.
UNIT = 1_000_000_000
PRIOR = 2
# A task hands its term counts on when it holds so many.
COUNTS_HELD = 500_000
# Numbers in one block of the table of terms and sources.
BLOCK_CELLS = 1_000_000

# ASCII letters in lower case; every other ASCII character separates terms.
_LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and n_docs: how often each source uses a term and in how many documents.

    The empty term stands for the source itself, so that one without terms has a row too.
    """
    def emptied(groups):
        for (lang, source), (n, n_docs) in groups.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n)), pa.array([source] * len(n)), pa.array(n.keys(), pa.binary()),
                 pa.array(n.values(), pa.int64()), pa.array(map(n_docs.__getitem__, n), pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])
        groups.clear()

    def count(batches):
        groups, held = defaultdict(lambda: (Counter({b"": 0}), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
                n, n_docs = groups[lang, source]
                terms = text.translate(_LETTERS).split()
                held -= len(n)
                n.update(terms)
                n_docs.update(set(terms))
                held += len(n)
                if held >= COUNTS_HELD:
                    yield from emptied(groups)
                    held = 0
        yield from emptied(groups)

    column = lambda c: F.coalesce(c, F.lit(""))
    return (docs.select(column("lang").alias("lang"), column("source").alias("source"), column("text").cast("binary").alias("text"))
            .mapInArrow(count, "lang string, source string, term binary, n long, n_docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + PRIOR) / (total + PRIOR * terms)), exact beyond 64 bits."""
    share = F.lit(UNIT).cast("decimal(10)") * (n + PRIOR).cast("decimal(20)")
    return 1 + F.call_function("div", share, (total + PRIOR * terms).cast("decimal(20)"))


def in_skyband(n: np.ndarray, in_lang: np.ndarray, place: np.ndarray, k: int, block: int = 1000) -> np.ndarray:
    """Positions of the terms that fewer than k others dominate by higher n, lower in_lang and earlier place.

    Terms are taken in an order in which none comes before one that dominates it.
    The first k terms that dominate another are in the skyband themselves, so it is
    enough to look at the terms kept so far and at those of the same block.
    """
    order = np.lexsort((place, in_lang, -n))
    kept = order[:0]
    for i in range(0, len(order), block):
        some = order[i:i + block]
        others = np.concatenate([kept, some])
        dominated = ((n[others, None] >= n[some]) & (in_lang[others, None] <= in_lang[some]) & (place[others, None] < place[some]))
        kept = np.concatenate([kept, some[dominated.sum(axis=0) < k]])
    return kept


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """The rows of `terms` (lang, source, term, n, in_lang) in the skyband of their source within their partition."""
    def keep(batches):
        kept = {}
        for batch in batches:
            for key, rows in batch.groupby(["lang", "source"], sort=False):
                rows = pd.concat([kept[key], rows], ignore_index=True) if key in kept else rows
                place = np.argsort(np.argsort(rows["term"].to_numpy(object), kind="stable"), kind="stable")
                kept[key] = rows.iloc[in_skyband(rows["n"].to_numpy(), rows["in_lang"].to_numpy(), place, k)]
        yield from kept.values()

    columns = terms.select("lang", "source", F.col("term").cast("binary").alias("term"), "n", "in_lang")
    return columns.mapInPandas(keep, columns.schema).withColumn("term", F.col("term").cast("string"))


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, k: int = MARKING_TERMS) -> DataFrame:
    """Per (lang, source) of `docs`: lang, source, part, item, value, rank.

    Part `pair` ranks every other source of the language by how much its
    frequencies p and q of all kept terms differ, the sum of
    floor((p - q)^2 / (p + q)).  Part `term` names the k kept terms that are most
    typical of the source, by the same measure against the whole language.  Ranks
    go by value, then by item in UTF-8 order.

    Terms are runs of ASCII letters and characters beyond ASCII; only A-Z become
    lower case.  A null lang, source or text counts as empty.  A language without
    kept terms has pairs of value 0, a single source has none, and an empty table
    gives an empty result.  Repeated rows each count; other columns are ignored.
    """
    counts = stored(term_counts(docs), "term-counts")
    langs = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("n_docs").alias("n_docs"))
                   .where(F.col("n_docs") >= least_documents).select("lang", "term", "in_lang"), "kept-terms")
    sizes = langs.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    kept = stored(counts.join(langs, ["lang", "term"]), "kept-counts")
    sources = stored(counts.where("term = ''").select("lang", "source")
                     .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                     .join(sizes, "lang", "left").fillna(0), "sources")

    some_terms = sources.where("terms > 0")
    in_source = frequency(F.col("n"), F.col("total"), F.col("terms"))
    in_lang = frequency(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    typical = kept.join(some_terms, ["lang", "source"]).where(in_source > in_lang)
    merged = skybands(skybands(typical, k).repartition("lang", "source"), k)
    terms = (merged.join(some_terms, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     in_source.alias("p"), in_lang.alias("q"))
             .select("lang", "source", "part", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value")))

    # One row for each kept term of a language, with its frequency in every source by source name.
    columns = some_terms.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total", "terms"))).alias("sources"))
    used = kept.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("used"))
    table = used.join(columns, "lang").select("lang", F.transform("sources", lambda s: frequency(
        F.coalesce(F.col("used")[s["source"]], F.lit(0)), s["total"], s["terms"])).alias("p"))

    def differences(batches):
        sums = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False)["p"]:
                step = max(1, BLOCK_CELLS // len(rows.iloc[0]))
                for i in range(0, len(rows), step):
                    block = np.stack(rows.iloc[i:i + step].to_numpy())
                    for a in range(block.shape[1]):
                        sums[lang, a] = sums.get((lang, a), 0) + _divergence(block, block[:, a, None]).sum(axis=0)
        for (lang, a), values in sums.items():
            yield pd.DataFrame({"lang": lang, "a": a, "b": range(len(values)), "value": values})

    found = (table.mapInPandas(differences, "lang string, a int, b int, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).join(columns, "lang")
             .select("lang", F.col("sources")[F.col("a")]["source"].alias("source"),
                     F.col("sources")[F.col("b")]["source"].alias("item"), "value"))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").join(found, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return terms.union(pairs).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= k))
