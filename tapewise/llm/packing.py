"""Token ids packed into rows of fixed length, for training on packed sequences.

Each task packs the documents of its own part of the table, so no ids are
shuffled.  Documents longer than a row are cut into whole rows and a rest.
The pieces go in by decreasing length, each into the fullest row it still fits.
A segment tree over free space finds that row: it holds which amounts of free
space some open row has, and gives the least one that is large enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from tapewise.llm.byte_bpe import read_ranks

ROW_TOKENS = 2048
# Tokens a task gathers before it packs them.
BUFFER_TOKENS = 4_000_000
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PACKED = ("doc_ids array<bigint>, doc_offsets array<int>, lengths array<int>, "
          "cumulative_lengths array<int>, position_resets array<int>, ids binary")


class FreeSpace:
    """Open rows by their free space, over a segment tree whose leaves are amounts of free space."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while node and not self.used[node]:
            self.used[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """(free space, row) of the fullest open row with room for `length`, which closes; None without one."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # nothing to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        while node and not (self.rows[free] if node >= self.leaves else self.used[2 * node] or self.used[2 * node + 1]):
            self.used[node] = False
            node //= 2
        return free, row


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Rows of indices into `lengths`, none above `row_tokens` in total; longest pieces first."""
    rows: list[list[int]] = []
    space = FreeSpace(row_tokens)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, row = space.take(lengths[i]) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if free > lengths[i]:
            space.add(free - lengths[i], row)
    return rows


def packed_rows(docs: DataFrame, rank_file: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """The id matrix, one row per packed sequence.

    ids has `row_tokens` little-endian unsigned 32-bit ids; the free id after the
    last rank fills the end.  For its pieces in order, doc_ids and doc_offsets
    say which document and from which token on, lengths how many tokens,
    cumulative_lengths (from 0) where they lie, and position_resets where
    positions start again from 0.  Each token of each document appears once.

    Documents without text give no tokens and appear nowhere.  Repeated rows
    are packed each; a null doc_id stays null; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def pack(pieces):
        lengths = [len(ids) for _, _, ids in pieces]
        for row in best_fit(lengths, row_tokens):
            ids = np.full(row_tokens, pack.filler, "<u4")
            ends = np.cumsum([0] + [lengths[i] for i in row])
            for i, start in zip(row, ends):
                ids[start:start + lengths[i]] = pieces[i][2]
            yield ([pieces[i][0] for i in row], [pieces[i][1] for i in row], [lengths[i] for i in row],
                   ends.tolist(), ends[:-1].tolist(), ids.tobytes())

    def run(batches):
        bpe = rank_encoding(ranks.value)
        pack.filler = bpe.max_token_value + 1
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(bpe.encode_ordinary(text or ""), "<u4")
                for at in range(0, len(ids), row_tokens):
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), at, ids[at:at + row_tokens]))
                held += len(ids)
                if held >= BUFFER_TOKENS:
                    yield frame(pack(pieces))
                    pieces, held = [], 0
        if pieces:
            yield frame(pack(pieces))

    def frame(rows):
        return pd.DataFrame(list(rows), columns=[c.split()[0] for c in PACKED.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, PACKED)


def rank_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    import base64

    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def write_packed(docs: DataFrame, rank_file: str, path: str, row_tokens: int = ROW_TOKENS) -> None:
    """Write the id matrix of `docs` as Parquet below `path`, which must not exist yet."""
    packed_rows(docs, rank_file, row_tokens).write.parquet(path)
