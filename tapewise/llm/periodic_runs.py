"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with period q, at least twice as long as q, that no
neighbouring word continues.  Its root, the repeated part, can be turned so that
it is a Lyndon word: smaller than all its other endings, in the order of the
words' numbers or in the reverse order.  At every word the longest Lyndon word
that begins there is a candidate for a root.  How far a candidate's period
reaches is asked of two suffix trees, one of the text and one of its reversal:
words i and j begin equally for as long as the path of their lowest common
ancestor, which a tour of the tree answers in constant time.

Trees are built only for parts of a text that repeat six words in a row, as
every run of twelve words or more does throughout.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int], int]:
    """Ukkonen's suffix tree of `symbols`, whose last one must occur nowhere else.

    Returns (children, begins, ends, leaves, width): child `c` of node `v` by symbol
    `s` is children[v * width + s], the edge into a node reads symbols[begin:end],
    and leaves[i] is the leaf of the suffix from i on.
    """
    n, width = len(symbols), max(symbols) + 1
    children: dict[int, int] = {}
    begins, ends, links, leaves = [0], [0], [0], []
    node = edge = length = waiting = 0  # where the next suffix branches off, and how many wait for it
    for i, symbol in enumerate(symbols):
        waiting += 1
        branched = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begins)
                above = node
            else:
                begin = begins[child]
                span = ends[child] - begin
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[begin + length] == symbol:
                    if branched:
                        links[branched] = node
                    length += 1
                    break
                above = children[key] = len(begins)
                begins.append(begin)
                ends.append(begin + length)
                links.append(0)
                begins[child] = begin + length
                children[above * width + symbols[begin + length]] = child
                children[above * width + symbol] = len(begins)
            if branched:
                links[branched] = above
            branched = above if child is not None else 0
            leaves.append(len(begins))
            begins.append(i)
            ends.append(n)
            links.append(0)
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return children, begins, ends, leaves, width


class CommonPrefixes:
    """Lengths of common prefixes of the suffixes of `symbols` (numbers from 1 on) in constant time.

    A tour of the tree meets the leaves in the order of their suffixes.  The
    shallowest node between two leaves is their lowest common ancestor, so the
    tour keeps one depth for each pair of neighbouring leaves, and a table of the
    least depth in runs of 1, 2, 4, ... of them finds the shallowest.
    """

    def __init__(self, symbols: list[int]):
        children, begins, ends, leaves, width = suffix_tree([*symbols, 0])
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
        first = np.searchsorted(keys[order] // width, np.arange(len(begins) + 1)).tolist()
        depth, shallowest = [0] * len(begins), [0] * len(begins)
        tour, lows, todo = [], [], [0]
        while todo:
            node = todo.pop()
            some = below[first[node]:first[node + 1]]
            if not some:
                tour.append(node)
                lows.append(shallowest[node])
                continue
            here = depth[node]
            for child in reversed(some):
                depth[child] = here + ends[child] - begins[child]
                shallowest[child] = here
                todo.append(child)
            shallowest[some[0]] = shallowest[node]
        place = np.empty(len(begins), np.int64)
        place[tour] = np.arange(len(tour))
        self.rank = place[leaves]
        self.least = [np.array(lows, np.int32)]
        while 2 << len(self.least) - 1 <= len(tour):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank, or -1."""
    out, open_places = [-1] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def _runs_of_part(numbers: np.ndarray) -> np.ndarray:
    """(start, length, period) of the runs of a list of word numbers."""
    n = len(numbers)
    symbols = (np.unique(numbers, return_inverse=True)[1] + 1).tolist()
    forwards, backwards = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
    rank = forwards.rank[:n]
    # A Lyndon word ends where the next smaller suffix begins; reverse ranks give the reverse order.
    ends = np.array([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    begins = np.broadcast_to(np.arange(n), ends.shape)[ends > 0]
    ends = ends[ends > 0]
    period = ends - begins
    start = begins - backwards(n - begins, n - ends)
    length = ends + forwards(begins, ends) - start
    found = np.stack([start, length, period], axis=1)
    return np.unique(found[length >= np.maximum(LEAST_WORDS, 2 * period)], axis=0)


def _repeating_parts(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Parts outside of which no run lies: there, half the least run stands again within the same part."""
    half = LEAST_WORDS // 2
    n = len(numbers) - half + 1
    grams = np.zeros(n, np.uint64)
    for i in range(half):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + numbers[i:i + n].astype(np.uint64)
    at, parts = np.arange(n), np.zeros(n, np.uint64)
    while True:
        which = pd.factorize(grams[at] ^ parts * np.uint64(0xD6E8FEB86659FD93))[0]
        again = np.bincount(which)[which] > 1
        if not again.any():
            return []
        at = at[again]
        change = np.bincount(at + 1, minlength=len(numbers) + 2)
        change[half:] -= change[:-half].copy()
        borders = np.flatnonzero(np.diff(np.cumsum(change) > 0))
        starts, stops = borders[::2], borders[1::2]
        if again.all():
            return [(a, b) for a, b in zip(starts.tolist(), stops.tolist()) if b - a >= LEAST_WORDS]
        parts = np.searchsorted(starts, at, "right").astype(np.uint64)


def runs_of_words(words: list[bytes]) -> np.ndarray:
    """(start, length, period) of each run of twelve words or more, by start, then period."""
    none = np.empty((0, 3), np.int64)
    if len(words) < LEAST_WORDS:
        return none
    numbers = pd.factorize(np.array(words, object))[0]
    found = [_runs_of_part(numbers[a:b]) + (a, 0, 0) for a, b in _repeating_parts(numbers)]
    found = np.concatenate([none, *found])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, runs (start, length, period; by start, then period) and collapsed.

    Words are split at ASCII white space and counted from 0.  `collapsed` is the
    text with one space between words and each run cut to its first period; a
    word stays only if no run repeats it.  A null, blank or short text has no
    runs, and null collapses to an empty text.  Repeated rows each count, and
    other columns of `docs` are ignored.  Memory grows with the longest text.
    """
    def describe(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or b"").split()
                runs = runs_of_words(words)
                if len(runs):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = compress(words, np.cumsum(change[:-1]) == 0)
                rows.append((*runs.T, b" ".join(words)))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])], axis=1)

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        describe, f"doc_id {dict(docs.dtypes)['doc_id']}, start array<long>, length array<long>, period array<long>, "
                  "collapsed binary")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"),
                        F.col("collapsed").cast("string").alias("collapsed"))
