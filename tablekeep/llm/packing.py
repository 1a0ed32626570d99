"""Packs token ids into rows of fixed length by best-fit-decreasing: documents
from long to short, each into the fullest row that still has room, found with
a segment tree over the rows' free space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tablekeep.llm.bpe import PATTERN, encoder_of, load_ranks, vocabulary_file
from tablekeep.llm.common import documents

ROW_TOKENS = 2048
PADDING = 50_256  # the id after the vocabulary's last
TOKENS_AT_ONCE = 4_000_000  # packed together in one task, which bounds its memory

PACKED = ("ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, piece_nos array<int>")


@lru_cache(1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("packed", pat_str=PATTERN, mergeable_ranks=load_ranks(SparkFiles.get(vocabulary)), special_tokens={})


def _ids(text: str, vocabulary: str) -> np.ndarray:
    try:
        return _encoding(vocabulary).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # hundreds of thousands of spaces in a row overflow the library's pattern search
        return np.frombuffer(encoder_of(vocabulary).encode(text), "<u4")


class FreeSpace:
    """Counts rows by free space, in a segment tree that finds the smallest
    space of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def _add(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns (space, row) of the best fit, or None."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:  # no sibling to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return space, self.rows[space].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row; every length is 1 to `capacity`."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fit = free.take(lengths[piece])
        if fit is None:
            rows.append([])
            fit = capacity, len(rows) - 1
        rows[fit[1]].append(piece)
        if fit[0] > lengths[piece]:
            free.put(fit[0] - lengths[piece], fit[1])
    return rows


def pack(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, padding: int) -> Iterator[tuple]:
    """Rows as in PACKED from (document id, piece number, ids)."""
    for row in best_fit([len(p[2]) for p in pieces], capacity):
        ids = np.full(capacity, padding, "<u2" if padding < 2**16 else "<u4")
        ends = np.cumsum([len(pieces[i][2]) for i in row]).tolist()
        ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in row])
        resets = [0, *ends[:-1]] + [ends[-1]] * (ends[-1] < capacity)
        yield ids.tobytes(), ends[-1], ends, resets, [pieces[i][0] for i in row], [pieces[i][1] for i in row]


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = ROW_TOKENS, padding: int = PADDING) -> DataFrame:
    """Packed rows of exactly `capacity` ids: little-endian, 16 bits wide where
    the padding id fits. `segment_ends` are cumulative segment lengths,
    `position_resets` the places where positions start again at 0, padding
    included. Longer documents are cut into numbered pieces without loss;
    documents without tokens take no room and do not appear.

    Each task packs its own documents, so nothing is shuffled; a null or
    repeated id is carried along like any other."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            rows = list(pack(waiting, capacity, padding))
            waiting.clear()
            for at in range(0, len(rows), 1000):
                columns = zip(*rows[at:at + 1000])
                kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["ids", "n_tokens", "segment_ends", "position_resets", "doc_ids", "piece_nos"])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _ids(text.as_py() or "", vocabulary).astype("<u2" if padding < 2**16 else "<u4")
                waiting += [(doc_id, i // capacity, ids[i:i + capacity]) for i in range(0, len(ids), capacity)]
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield from flush()
                    tokens = 0
        yield from flush()
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, PACKED)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training rows of 2,048 ids."""
    return packed_documents(documents(spark, root), vocabulary_file(spark))
