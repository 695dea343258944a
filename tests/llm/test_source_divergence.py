"""Divergence of sources against plain Python, on texts made for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapewise.llm import source_divergence


def audit(docs, least=10, k=10):
    """The same report from its definition: every kept term of every source."""
    n, n_docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n[lang, source].update(terms)
        n_docs[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, d in n_docs[lang].items() if d >= least]
        whole = sum((n[lang, s] for s in sources), Counter())

        def p(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda a, b: (a - b) ** 2 // (a + b)
        each, q = {s: p(n[lang, s]) for s in sources}, p(whole)
        for s in sources:
            pairs = [(-sum(f(each[s][t], each[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(each[s][t], q[t]), t.encode()) for t in kept if n[lang, s][t] and each[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(4)
    words = ["the", "The", "été", "ÉTÉ", "x1y", "naïve", "z", *[f"{a}{b}" for a in "abcdefgh" for b in "ijklmn"]]
    out = [(chance.choice(["en", "de", None]), chance.choice(["a", "b", "c", "d", "", None]),
            " ".join(chance.choices(words, [i + 1 for i in range(len(words))], k=chance.randrange(40)))) for _ in range(600)]
    return out + [("fr", "a", "seul"), ("fr", "b", None), ("en", "silent", " 12 "), ("it", "one", "uno " * 50)]


def test_report_equals_its_definition(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTS_HELD", 50)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(3)
    got = source_divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in got} == audit(rows) and len(got) == len(audit(rows))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_few_dominate():
    chance = np.random.default_rng(1)
    n, in_lang, place = chance.integers(0, 30, 500), chance.integers(0, 30, 500), chance.permutation(500)
    dominated = [sum((n >= n[i]) & (in_lang <= in_lang[i]) & (place < place[i])) for i in range(500)]
    kept = source_divergence.in_skyband(n, in_lang, place, 5, block=37)
    assert sorted(kept) == [i for i in range(500) if dominated[i] < 5]


def test_frequencies_of_very_large_counts(spark):
    from pyspark.sql import functions as F
    n, total = 3 * 10**15, 10**16
    got = spark.range(1).select(source_divergence.frequency(F.lit(n), F.lit(total), F.lit(7))).first()[0]
    assert got == 1 + 10**9 * (n + 2) // (total + 14)
