"""Byte-level BPE encoding and decoding of document texts.

A text is split by the tokenizer's pattern, and in each piece the neighbouring
pair of lowest rank merges, leftmost first, until no pair has a rank.  The pair
ranks of a piece are the leaves of a segment tree over its byte positions whose
root holds the leftmost minimum; a merge changes at most three leaves, so it
costs the tree's height instead of another scan of the piece.  The trees of
many pieces stand side by side in one array and merge in step.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

# The split pattern of the rank files; white space is Unicode's White_Space property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NO_PAIR = np.iinfo(np.int64).max
# Encoded pieces each Python worker remembers, and bytes of trees that merge together.
KNOWN_PIECES = 400_000
FOREST_LEAVES = 1 << 20
# Pieces of a text handled at once, so that a very long text needs little memory.
PIECE_RUN = 200_000


class BytePairEncoder:
    """Encodes pieces of text by the lines of a rank file (base64 token, space, rank)."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {self.ranks[t[:i]] * len(self.tokens) + self.ranks[t[i:]]: r for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        found = regex.finditer(PATTERN, text)
        out = []
        while pieces := [m[0] for m in islice(found, PIECE_RUN)]:
            out.append(self._encode_pieces(pieces))
        return b"".join(out)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """`encode` of each text, with the unseen pieces of short texts merged together."""
        pieces = [regex.findall(PATTERN, t) if len(t) < PIECE_RUN else None for t in texts]
        self._learn({p for some in pieces if some for p in some})
        return [self.encode(t) if some is None else self._encode_pieces(some) for t, some in zip(texts, pieces)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            self._learn(set(pieces))
            return b"".join(map(self.known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        by_height: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                by_height.setdefault((len(data) - 1).bit_length(), []).append(piece)
        for height, group in by_height.items():
            step = max(1, FOREST_LEAVES >> height)
            for i in range(0, len(group), step):
                some = group[i:i + step]
                self.known.update(zip(some, self._merge([p.encode() for p in some], 1 << height)))

    def _rank_of_pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to; NO_PAIR without one or where a side is -1."""
        pair = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of each piece of at most `width` bytes, a power of two."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        filled = np.arange(width) < lengths[:, None]
        # One spare column stands for the end of a piece, and for what lies before its start.
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width][filled] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
        before[:, 0] = width

        def leaf(rank, position):
            # Rank first, then position: the minimum is the leftmost pair of lowest rank.
            return np.where(rank == NO_PAIR, NO_PAIR, rank * width + position)

        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = leaf(self._rank_of_pair(symbol[:, :-1], symbol[:, 1:]), np.arange(width))
        node = width
        while node > 1:
            tree[:, node // 2:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
            node //= 2

        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            best = tree[row, 1]
            at, merged = best % width, best // width
            gone = after[row, at]
            follower, previous = after[row, gone], before[row, at]
            symbol[row, at], symbol[row, gone] = merged, -1
            after[row, at], before[row, follower] = follower, at
            before[:, width] = width
            changed = np.concatenate([at, gone, previous])
            rows = np.tile(row, 3)
            ranks = np.concatenate([self._rank_of_pair(merged, symbol[row, follower]),
                                    np.full(len(row), NO_PAIR),
                                    self._rank_of_pair(symbol[row, previous], merged)])
            live = changed < width
            rows, changed, ranks = rows[live], changed[live], ranks[live]
            tree[rows, changed + width] = leaf(ranks, changed)
            node = (changed + width) // 2
            while node[0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node //= 2
            row = row[tree[row, 1] != NO_PAIR]

        ids = symbol[:, :width]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@lru_cache(maxsize=1)
def encoder(rank_lines: bytes) -> BytePairEncoder:
    """The worker's encoder, which keeps the pieces it has seen from task to task."""
    return BytePairEncoder(rank_lines)


def read_ranks(rank_file: str) -> bytes:
    with open(rank_file, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: doc_id and ids, the token ids of the whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Every row is encoded by itself, so
    repeated rows, null doc_ids and further columns need no care.  The rank
    file is read where the job is started and sent to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches):
        bpe = encoder(ranks.value)
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.iloc[i:i + 256]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": bpe.encode_all(some["text"].fillna("").tolist())})

    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """`encoded` (doc_id, ids) with `decoded`, the bytes that the ids stand for; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches):
        bpe = encoder(ranks.value)
        for batch in batches:
            yield batch.assign(decoded=[None if ids is None else bpe.decode(ids) for ids in batch["ids"]])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInPandas(decode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary, decoded binary")
