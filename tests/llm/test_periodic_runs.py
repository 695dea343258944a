"""Periodic runs against a search of every period, on words made for the tests."""

import random

from tapewise.llm.periodic_runs import periodic_runs, runs_of_words


def every_run(words):
    """(start, length, period) of each run, by trying every period at every place."""
    out = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            repeats = lambda p: all(words[x] == words[x + p] for x in range(start, start + length - p))
            if length >= max(12, 2 * q) and not any(map(repeats, range(1, q))):
                out.append((start, length, q))
            i = max(i, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_words(chance):
    """Words from small or large vocabularies, half of the time periodic from some word on."""
    n, kinds = chance.randrange(70), chance.choice([1, 2, 3, 5, 30])
    words = [f"w{chance.randrange(kinds)}" for _ in range(n)]
    if n and chance.random() < 0.5:
        a = chance.randrange(n)
        p = 1 + (n - a) // chance.randrange(2, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_equal_those_of_every_period():
    chance = random.Random(1)
    for _ in range(1500):
        words = some_words(chance)
        assert [tuple(r) for r in runs_of_words([w.encode() for w in words]).tolist()] == every_run(words)


def test_a_long_text_with_a_long_period():
    words = [b"%d" % (i * i % 7919) for i in range(3000)] * 3 + [b"end"]
    assert runs_of_words(words).tolist() == [[0, 9000, 3000]]


def test_documents(spark):
    chance = random.Random(2)
    texts = {i: some_words(chance) for i in range(60)}
    rows = [(i, "\t ".join(words) + "\n", "x") for i, words in texts.items()]
    rows += [(100, None, "x"), (101, " \n", "x"), (None, "no id " * 9, "x"), (102, "é ü " * 20, None), (102, "é ü " * 20, None)]
    texts |= {100: [], 101: [], None: ["no", "id"] * 9, 102: ["é ü"] * 20}
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        runs = every_run(texts[r["doc_id"]])
        assert [tuple(x) for x in r["runs"]] == runs and r["collapsed"] == collapsed(texts[r["doc_id"]], runs)
    assert periodic_runs(docs.limit(0)).count() == 0
