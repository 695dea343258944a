"""Toxicity scores learned by weak supervision.

Many simple voters look at a text: words of a short lexicon, patterns, and
fragments that are far more common in texts labelled toxic.  A generative model
estimates from their agreement how often each one fires in toxic and in clean
texts, and counts voters that fire together as one.  Its posterior labels train
a linear classifier over the same evidence, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Insults that count as whole words.
LEXICON = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "idiots", "loser", "losers", "moron",
           "morons", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
PATTERNS = (r"[!?]{3}", r"\bshut\s+up\b", r"\b(?:hate|despise)\s+you\b")

# Characters of a fragment: short ones find parts of words, long ones beginnings and endings.
FRAGMENTS = (5, 7, 9)
# The model is fitted on at most so many labelled texts of each label, chosen by a hash of doc_id.
SAMPLE_PER_LABEL = 4096
MOST_FRAGMENTS = 1024
# A task hands its fragment counts on when it holds so many, whatever the number and length of its texts.
COUNTS_HELD = 400_000
# A text without evidence counts as clean, however many of the labels are toxic.
MOST_TOXIC = 0.2
# A fragment votes if it is so many times as common in toxic texts and occurs in so many of them.
LEAST_RATIO = 30.0
LEAST_TEXTS = 5


class Voters:
    """Finds which voters fire for a text: lexicon words, then patterns, then fragments."""

    def __init__(self, fragments: list[str]):
        self.count = len(LEXICON) + len(PATTERNS) + len(fragments)
        self.patterns = [re.compile(p, re.IGNORECASE) for p in PATTERNS]
        self.strings = ahocorasick.Automaton()
        numbers: dict[str, list[int]] = {}
        for i, s in [*enumerate(LEXICON), *enumerate(fragments, len(LEXICON) + len(PATTERNS))]:
            numbers.setdefault(s, []).append(i)
        for s, found in numbers.items():
            self.strings.add_word(s, (len(s), found))
        self.strings.make_automaton()

    def votes(self, text: str | None) -> list[int]:
        text = f" {text or ''} ".lower()
        found = {len(LEXICON) + i for i, p in enumerate(self.patterns) if p.search(text)}
        for end, (length, numbers) in self.strings.iter(text):
            for i in numbers:
                if i >= len(LEXICON) or not (text[end - length].isalnum() or text[end + 1].isalnum()):
                    found.add(i)
        return sorted(found)


def label_model(votes: np.ndarray, balance: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of toxic for each row of `votes` (texts by voters, 0 or 1).

    `balance` is the part of the texts that is toxic; a voter that does not fire
    abstains.  Starts from whether any voter fires, then alternates between each voter's
    firing rates in both classes and the posteriors.  A voter that correlates
    with others among toxic texts weighs as much less as they repeat it.
    """
    posterior = np.where(votes.any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        toxic = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        # No voter is worse than what it takes to become one.
        clean = np.minimum(((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1), toxic / LEAST_RATIO)
        spread = (votes - toxic) * np.sqrt(posterior)[:, None]
        covariance = spread.T @ spread
        scale = np.sqrt(np.diag(covariance)) + 1e-9
        weight = 1 / np.maximum(((covariance / scale / scale[:, None]) ** 2).sum(axis=0), 1)
        evidence = votes @ (weight * np.log(toxic / clean)) + np.log(balance / (1 - balance))
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    step = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + penalty / len(x))
    previous = weights
    for i in range(rounds):
        ahead = weights + i / (i + 3) * (weights - previous)
        gradient = x.T @ (1 / (1 + np.exp(-x @ ahead)) - target) / len(x) + penalty / len(x) * ahead
        previous, weights = weights, ahead - step * gradient
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fragments and classifier weights learned from the texts of `docs` that `labels` (doc_id, toxic) names.

    The lexicon's words alone count as toxic examples and an empty text as a
    clean one, so that there is a model even without labels.
    """
    known = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
              for label in (0, 1)]
    ids = chosen[0].union(chosen[1]).toPandas()
    # At most two labels' worth of rows.
    ids = F.broadcast(docs.sparkSession.createDataFrame(ids, known.schema))
    sample = docs.select("doc_id", "text").join(ids, "doc_id").select("text", "toxic")

    def emptied(texts):
        found = list(texts[0].keys() | texts[1].keys())
        for i in range(0, len(found), 100_000):
            some = pd.Series(found[i:i + 100_000], dtype=object)
            yield pd.DataFrame({"fragment": some, "in_toxic": some.map(texts[1].__getitem__),
                                "in_clean": some.map(texts[0].__getitem__)})
        for counts in texts:
            counts.clear()

    def count(batches):
        texts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                text = f" {text or ''} ".lower()
                for n in FRAGMENTS:
                    texts[toxic].update({text[i:i + n] for i in range(len(text) - n + 1)})
                if len(texts[0]) + len(texts[1]) >= COUNTS_HELD:
                    yield from emptied(texts)
        yield from emptied(texts)

    n_toxic, n_clean = (sample.where(F.col("toxic") == label).count() for label in (1, 0))
    share = known.agg((F.sum("toxic") + 1) / (F.count("*") + 20)).first()[0] or 0.05
    ratio = (F.col("in_toxic") + 0.5) / (n_toxic + 1) / ((F.col("in_clean") + 0.5) / (n_clean + 1))
    fragments = [r["fragment"] for r in (
        sample.mapInPandas(count, "fragment string, in_toxic long, in_clean long")
        .groupBy("fragment").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where((F.col("in_toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .orderBy((F.col("in_toxic") * F.log(ratio)).desc(), "fragment").limit(MOST_FRAGMENTS).collect())]

    def vote(batches):
        voters = Voters(fragments)
        for batch in batches:
            yield pd.DataFrame({"votes": [voters.votes(t) for t in batch["text"]]})

    fired = [r["votes"] for r in sample.mapInPandas(vote, "votes array<int>").collect()]
    voters = Voters(fragments)
    fired = sorted(fired) + [voters.votes(word) for word in LEXICON] + [voters.votes("")] * len(LEXICON)
    votes = np.zeros((len(fired), voters.count))
    for row, found in zip(votes, fired):
        row[found] = 1
    return fragments, fit_linear(votes, label_model(votes, min(share, MOST_TOXIC)))


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether the row is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned_score(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """The score of a text column, learned from the labels of rows that are not held out."""
    fitted = fit(docs, labels.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id", "toxic"))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fragments, weights = model.value
        voters = Voters(fragments)
        for texts in batches:
            evidence = np.array([weights[voters.votes(t)].sum() for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-weights[-1] - evidence)))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score (0 to 1, higher for toxic), predicted (1 from 0.5 on).

    Null and empty texts get the score of a text without any evidence; repeated
    rows score alike, and a row without an id is not held out.  Of several
    labels for a doc_id the greatest counts.
    """
    return (docs.select("doc_id", F.coalesce(in_held_out_fold(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        learned_score(docs, labels)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the texts that score 0.5 or more; all columns stay."""
    return docs.where(learned_score(docs, labels)("text") < 0.5)
