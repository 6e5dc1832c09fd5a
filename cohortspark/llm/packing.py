"""Encode documents and pack them into fixed-length training rows.

Documents longer than a row are cut into row-sized pieces without loss. The
pieces of a window are placed largest first, each into the row whose free space
fits it most tightly. A segment tree over free-space values finds that row in a
number of steps that depends on the row length alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import bounded

#: How texts are cut into pieces before the ranks apply, as the vocabulary was made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class FreeSpace:
    """Open rows by free space; finds the smallest free space that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._count(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, free space) with the least free space of ``size`` or more; None if none fits."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what is larger lies beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._count(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers; each row's sizes add up to ``capacity`` at most."""
    free, rows = FreeSpace(capacity), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, space = free.take(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if space > size:
            free.add(row, space - size)
    return rows


def _pack(ids: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int, end_id: int) -> pa.RecordBatch:
    """Pack the documents of one window. ``starts`` has one entry more than ``docs``."""
    sizes = np.diff(starts)
    pieces = -(-sizes // length)
    of = np.repeat(np.arange(len(docs)), pieces)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[of] + nth * length
    size = np.minimum(length, starts[of + 1] - begin)
    rows = best_fit_decreasing(size, length)
    order = np.array([p for row in rows for p in row], np.int64)
    per_row = np.array([len(r) for r in rows], np.int64)
    size, begin, of, nth = size[order], begin[order], of[order], nth[order]

    first = np.concatenate([[0], np.cumsum(per_row)])
    ends = np.cumsum(size)
    row_of = np.repeat(np.arange(len(rows)), per_row)
    row_start = np.concatenate([[0], ends])[first[:-1]]
    target = row_of * length + (ends - size - row_start[row_of])
    matrix = np.full(len(rows) * length, end_id, np.int32)
    within = np.arange(int(size.sum())) - np.repeat(ends - size, size)
    at = np.repeat(target, size) + within
    matrix[at] = ids[np.repeat(begin, size) + within]

    fences = np.zeros(len(order) + len(rows), np.int32)
    fences[np.arange(len(order)) + row_of + 1] = ends - row_start[row_of]
    lists = lambda values, offsets: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
    full = np.arange(len(rows) + 1) * length
    resets = (ends - size - row_start[row_of]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [lists(docs[of], first), lists(nth.astype(np.int32), first), lists(matrix, full),
         lists(fences, first + np.arange(len(rows) + 1)), lists(resets, first)],
        names=["doc_ids", "pieces", "token_ids", "cu_seqlens", "position_resets"])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = 2048, end_id: int = 50256,
                   window_tokens: int = 2_000_000) -> DataFrame:
    """Rows of exactly ``length`` ids from the whole texts of documents.

    Texts are encoded by a byte-level vocabulary of ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR. Every document
    ends with ``end_id``, so an empty one still takes one place. Returns pack_id,
    doc_ids and pieces (per segment: its document and which piece of it, from 0),
    token_ids, cu_seqlens (0, then the end of each segment) and position_resets
    (where positions start again at 0). Places after the last end are padding
    with ``end_id``.

    Each task packs windows of about ``window_tokens`` ids as it reads them, so
    nothing is shuffled and memory stays flat. Null texts count as empty; a null
    doc_id becomes -1. Repeated rows are packed one by one; an empty table gives no
    rows; other columns are ignored.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        ids: list[np.ndarray] = []
        held: list[int] = []
        tokens = 0
        for batch in bounded(batches, "text"):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(np.array([*encode(text or ""), end_id], np.int32))
                held.append(-1 if doc is None else doc)
                tokens += len(ids[-1])
                if tokens >= window_tokens:
                    yield window(ids, held)
                    ids, held, tokens = [], [], 0
        if held:
            yield window(ids, held)

    def window(ids: list[np.ndarray], held: list[int]) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        return _pack(np.concatenate(ids), starts, np.array(held, np.int64), length, end_id)

    schema = ("doc_ids array<bigint>, pieces array<int>, token_ids array<int>, cu_seqlens array<int>, "
              "position_resets array<int>")
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
            .select(F.monotonically_increasing_id().alias("pack_id"), "*"))
