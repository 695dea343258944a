"""License notices found by diagonal voting.

Every pair of neighbouring words in a document is joined to the places where
the notices hold it.  A hit at word i of the document and word j of a notice
votes for the diagonal i - j: all hits of one copy of the notice share it.  A
word put in or left out moves the rest to a neighbouring diagonal, so
neighbours merge before the votes are counted.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words of lower-case text: letters, digits and everything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Phrases that count wherever their words follow one another.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Short names, found like phrases.  "cc0" alone is also a colour, so a neighbour has to confirm it.
NAMES = {
    "creative commons": ("cc by", "creative commons attribution"),
    "cc0": ("cc0 1", "cc0 license", "cc0 licence", "cc0 public", "cc0 universal", "license cc0", "licence cc0",
            "under cc0", "commons cc0", "commons zero"),
    "lesser gpl": ("gnu library general public license",),
    "mozilla": ("mozilla public license",),
}

# Longer passages that may differ in some words: openings, conditions and warranties.
# Where other licenses share the rest of a passage, the words in brackets have to be there.
NOTICES = {
    "apache notice": (
        "licensed under the [apache] license version 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
        "irrevocable copyright license to reproduce prepare derivative works of"),
    "bsd notice": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed"),
    "creative commons": (
        "licensed under a [creative commons] attribution",
        "you are free to share copy and redistribute the material in any medium or format",
        "you must give appropriate credit provide a link to the license and indicate if changes were made"),
    "cc0": ("the person who associated a work with this deed has dedicated the work to the public domain",),
    "gpl notice": (
        "is free software you can redistribute it and or modify it under the terms of the [gnu general] public "
        "license as published by the free software foundation",),
    "gnu warranty": (
        "is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose",),
    "isc notice": (
        "permission to use copy modify and distribute this software for any purpose",
        "the software is provided as is and the author disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness"),
    "lesser gpl": ("gnu [lesser] general public license",),
    "mit notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
        "the software is provided as is without warranty of any kind express or implied including but not limited "
        "to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    "mozilla": ("this source code form is subject to the terms of the [mozilla] public license v 2 0",),
}

LEAST_SCORE = 0.8
# Diagonals this close together are parts of one copy.
NEAR = 3


def least_votes(n_pairs: int) -> int:
    """The word pairs of a notice that have to be found: one changed word, which takes two pairs, never loses it."""
    return min(math.ceil(LEAST_SCORE * n_pairs), n_pairs - 2)


def notice_pairs(spark) -> DataFrame:
    """Each pair of neighbouring words of all phrases, names and notices.

    Columns: notice (a number for each text), label, phrase, exact, n_pairs,
    least (pairs to be found), at, key (whether the pair holds the words that
    have to be there, or none have to), notice_pair.
    """
    texts = ([(label, True, True, text) for label, text in PHRASES.items()]
             + [(label, False, True, text) for label, names in NAMES.items() for text in names]
             + [(label, False, False, text) for label, notices in NOTICES.items() for text in notices])
    rows = []
    for notice, (label, phrase, exact, text) in enumerate(texts):
        needed = re.search(r"\[(.*)]", text)
        words = re.sub(r"[][]", "", text).split()
        n_pairs = len(words) - 1
        least = n_pairs if exact else least_votes(n_pairs)
        rows += [(notice, label, phrase, exact, n_pairs, least, i,
                  needed is None or f" {needed[1]} " in f" {a} {b} ", f"{a} {b}")
                 for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "notice int, label string, phrase boolean, exact boolean, n_pairs int, "
                                       "least int, at int, key boolean, notice_pair string")


def license_places(docs: DataFrame) -> DataFrame:
    """Copies of phrases, names and notices: doc_id, label, phrase, first_word, last_word, score.

    first_word and last_word are the places of the copy's first and last words
    found, counted from 0; score is the part of its word pairs found there,
    always 1 for phrases and names.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    found = (docs.select("doc_id", words.alias("words")).where("size(words) > 1")
             .select("doc_id", F.posexplode(pairs).alias("place", "pair")))
    known = notice_pairs(docs.sparkSession)
    # The notices are a fixed list.  The hash finds a pair and its text verifies it.
    hits = (found.join(F.broadcast(known), (F.xxhash64("pair") == F.xxhash64("notice_pair"))
                       & (F.col("pair") == F.col("notice_pair")))
            .select("doc_id", *[c for c in known.columns if c != "notice_pair"], "place",
                    (F.col("place") - F.col("at")).alias("diagonal")))
    copy = ["doc_id", "notice", "label", "phrase", "exact", "n_pairs", "least"]
    votes = hits.groupBy(*copy, "diagonal").agg(
        F.collect_set("at").alias("votes"), F.max("key").alias("key"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    # Copies of a phrase or name stay apart; of a notice, neighbouring diagonals that follow on are one copy.
    starts = (F.col("exact") | F.lag("diagonal").over(order).isNull()
              | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR)
              | (F.col("first") - F.lag("first").over(order) > F.col("n_pairs") + NEAR))
    merged = (votes.withColumn("starts", starts.cast("int"))
              .withColumn("copy", F.sum("starts").over(order))
              .groupBy(*copy, "copy").agg(
                  F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("n_votes"), F.max("key").alias("key"),
                  F.min("first").alias("first_word"), (F.max("last") + 1).alias("last_word")))
    return (merged.where(F.col("key") & (F.col("n_votes") >= F.col("least")))
            .select("doc_id", "label", "phrase", "first_word", "last_word", (F.col("n_votes") / F.col("n_pairs")).alias("score")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of phrases, first_word and last_word are the least
    and greatest word where one starts (null without any), base_labels names
    them and labels the names and notices too, and score is the best copy's, else 0.

    Null and empty texts have no words.  Rows that share a doc_id, or have none,
    show their findings together.
    """
    base = F.when(F.col("phrase"), F.col("first_word"))
    found = license_places(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("score").alias("score"))
    counts = docs.select("doc_id", F.regexp_count(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD)).cast("long").alias("n_words"))
    return (counts.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
            .fillna(0, ["n_base", "score"]).fillna("", ["base_labels", "labels"]))
