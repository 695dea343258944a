"""Secrets found through an inverted index of trigrams.

Each rule's pattern tells which three-letter strings a match must hold.  The
index lists the documents of just these trigrams; intersecting its lists leaves
the few documents in which a rule can match at all, and only there the pattern
runs.  Rules without such trigrams, like long hexadecimal runs, run everywhere.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.llm.storage import stored

# Base kinds, in the order that breaks ties, then further ones.
BASE = {
    "assign": r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
FURTHER = {
    "github": r"ghp_[A-Za-z0-9]{36}",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
}
RULES = BASE | FURTHER
# What a match needs besides its pattern, as a pattern for the matched text.  A value that is
# too short still takes its text, so that no other match begins inside it.
LONG_ENOUGH = {"assign": r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8,}$"}

GAP = "\0"


def possible_texts(parsed) -> list[str]:
    """What the pattern can match, with GAP for parts that may hold anything."""
    texts = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts = [chr(value)]
        elif kind is op.SUBPATTERN:
            parts = possible_texts(value[-1])
        elif kind is op.BRANCH:
            parts = [t for branch in value[1] for t in possible_texts(branch)]
        elif kind is op.MAX_REPEAT and value[0] <= 1:
            inner = possible_texts(value[2])
            parts = inner if value[1] == 1 else [t + GAP for t in inner]
            if value[0] == 0:
                parts = [GAP] if all(GAP in t for t in parts) else ["", *parts]
        else:
            parts = [GAP]
        texts = [a + b for a in texts for b in parts]
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which a match must hold one set whole; None if it may hold none."""
    sets = {frozenset(part[i:i + 3] for part in text.lower().split(GAP) for i in range(len(part) - 2))
            for text in possible_texts(_parser.parse(pattern))}
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted) if all(sets) else None


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents in which a rule may match: id, rules."""
    terms = [(rule, i, len(s), t) for rule, sets in queries.items() for i, s in enumerate(sets) for t in sorted(s)]
    wanted = F.lit(sorted({t for *_, t in terms}))
    postings = (docs.select(F.col("doc_id").alias("id"), F.lower("text").alias("text"))
                .select("id", F.explode(F.filter(wanted, lambda t: F.contains(F.col("text"), t))).alias("trigram"))
                .distinct())
    # The terms are those of a fixed list of rules.
    query = F.broadcast(docs.sparkSession.createDataFrame(terms, "rule string, part int, size int, trigram string"))
    return (postings.join(query, "trigram").groupBy("id", "rule", "part", "size").count().where("count = size")
            .groupBy("id").agg(F.sort_array(F.collect_set("rule")).alias("rules")))


def matches(text: Column, kind: str, order: int) -> Column:
    """Places of the rule's matches in `text`: array of (start, order, kind, end) in code points.

    The pattern also takes what lies before a match, so that running lengths give the places.
    \\G ties it to the previous match, so that the rest of a text is searched only once.
    """
    rule = F.lit(rf"\G(?s:.*?)({RULES[kind]})")
    steps = F.arrays_zip(F.transform(F.regexp_extract_all(text, rule, F.lit(0)), lambda x: F.length(x)).alias("step"),
                         F.regexp_extract_all(text, rule, F.lit(1)).alias("found"))
    empty = F.lit(None).cast("array<struct<start:int,order:int,kind:string,end:int,found:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(
        "array<struct<start:int,order:int,kind:string,end:int,found:string>>")).alias("places"))

    def add(total, x):
        end = total["at"] + x["step"]
        place = F.struct((end - F.length(x["found"])).alias("start"), F.lit(order).alias("order"),
                         F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(total["places"], F.array(place)).alias("places"))

    places = F.aggregate(steps, start, add, lambda total: total["places"])
    if kind in LONG_ENOUGH:
        places = F.filter(places, lambda p: F.regexp_like(p["found"], F.lit(LONG_ENOUGH[kind])))
    return F.transform(places, lambda p: F.struct(p["start"], p["order"], p["kind"], p["end"]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and secrets, an array of (start, order, kind, end) by start.

    Places count code points, the end exclusive; matches of one kind never
    overlap.  Null and empty texts have none, repeated rows are scanned each,
    and other columns are ignored.
    """
    queries = {kind: trigram_query(pattern) for kind, pattern in RULES.items()}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    possible = stored(candidates(texts, {k: q for k, q in queries.items() if q}), "secret-candidates")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, kind in enumerate(RULES):
        here = (F.array_contains("rules", kind) if queries[kind]
                else F.regexp_like("text", F.lit(FULL_SCAN[kind])))
        found.append(F.when(here, matches(F.col("text"), kind, order)).otherwise(none))
    return (texts.join(possible, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", F.array_sort(F.concat(*found)).alias("secrets")))


# A quicker test for rules that run everywhere.
FULL_SCAN = {"hex": r"[0-9a-f]{32}"}
