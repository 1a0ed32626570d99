"""Byte-level BPE as a finite-state transducer that is determinised as texts
need it, and a streaming decoder.

A sequence of tokens is what merging by rank produces exactly when every two
neighbours stay apart when merged on their own. The merges compile into that
relation: the last token is the transducer's state, and a token may follow if
the two stay apart. Each prefix of a word has one valid last token, so a token
is settled after looking ahead by no more than the tokens that overlap its end.
Words do not depend on each other: the deterministic transition of a word is
worked out when it first occurs, and looked up from then on."""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tablekeep.llm.common import documents

# Contractions, words, numbers and punctuation with their leading space, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED = 500_000  # words and chunks per Python worker, twice at most: up to 350 MB
REMEMBERED_BESIDE_OTHERS = 200_000  # where workers also serve other stages: half the memory, a quarter more time
LONG_GAP = re.compile(r"\s ").search


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Turns the bytes of one word into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.edges = lru_cache(None)(self._edges)  # one entry a token
        self.apart = lru_cache(1_000_000)(self._apart)

    def merged(self, piece: bytes, below: int | None = None) -> list[bytes]:
        """The piece's parts after joining the neighbours of lowest rank again and again."""
        parts, end = [piece[i:i + 1] for i in range(len(piece))], len(self.ranks) if below is None else below
        while len(parts) > 1:
            best = min((self.ranks.get(a + b, end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] >= end:
                break
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def _edges(self, token: bytes) -> tuple[list, list] | None:
        """The pieces that stand at the token's left and at its right end while
        it is merged, each with the rank at which the next larger one replaces
        it. None if merging never makes this token."""
        if len(token) == 1:
            return [(token, len(self.ranks))], [(token, len(self.ranks))]
        rank = self.ranks[token]
        parts = self.merged(token, rank)
        ends = [self.edges(p) for p in parts]
        if len(parts) != 2 or None in ends:
            return None
        grown = (token, len(self.ranks))
        return [*ends[0][0][:-1], (parts[0], rank), grown], [*ends[1][1][:-1], (parts[1], rank), grown]

    def _apart(self, left: int | None, right: int) -> bool:
        """Whether two tokens stay two when their bytes are merged side by side:
        no pieces that meet at the border at the same time may join. Of equal
        ranks the leftmost pair joins first."""
        after = self.edges(self.tokens[right])
        before = self.edges(self.tokens[left]) if left is not None else None
        if after is None or left is not None and before is None:
            return False
        i = j = 0
        while before and i < len(before[1]) and j < len(after[0]):
            (a, a_until), (b, b_until) = before[1][i], after[0][j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            i, j = i + (a_until <= b_until), j + (b_until <= a_until)
        return True

    def encode(self, word: bytes) -> list[int]:
        """Ids of a whole word; a word that is itself a token stays one.

        Reads the longest token that may follow the last one. Where none fits,
        that place is on no valid path: the token before it is read shorter."""
        if word in self.ranks:
            return [self.ranks[word]]
        ranks, apart, size = self.ranks, self.apart, len(word)
        ids: list[int | None] = [None]
        places, closed, end = [0], set(), min(size, self.longest)
        while places[-1] < size:
            start = places[-1]
            while end > start:
                token = ranks.get(word[start:end])
                if token is not None and end not in closed and apart(ids[-1], token):
                    break
                end -= 1
            if end > start:
                ids.append(token)
                places.append(end)
                end = min(size, end + self.longest)
            else:
                closed.add(start)
                end = places.pop() - 1
                ids.pop()
        return ids[1:]


class Remembered(dict):
    """Values by key, computed as keys occur. When it is full, the values used
    since it last was stay at hand, and so do those of long keys never."""

    def __init__(self, compute: Callable[[str], bytes], most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class Encoder:
    """Texts to packed ids (little-endian unsigned 32-bit) and back."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(PATTERN).findall
        self.word = Remembered(self._word, remembered)
        self.after_space = Remembered(lambda chunk: self.piecewise(" " + chunk), remembered)
        by_id = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.lengths = np.array([len(t) for t in by_id], np.int64)
        self.starts, self.bytes = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(by_id), np.uint8)

    def _word(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def piecewise(self, text: str) -> bytes:
        return b"".join(map(self.word.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> bytes:
        """Null gives no ids. No match of the pattern reaches over a space that
        follows other than white space, so what lies between such spaces is
        looked up whole; texts with longer gaps are split match by match."""
        text = text or ""
        if LONG_GAP(text):
            return self.piecewise(text)
        first, *chunks = text.split(" ")
        return self.piecewise(first) + b"".join(map(self.after_space.__getitem__, chunks))

    def bytes_of(self, ids: np.ndarray) -> bytes:
        """The tokens' bytes, joined."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()

    def decode(self, packed: bytes, ids_at_once: int = 65_536) -> Iterator[str]:
        """Text of packed ids, piece by piece. A character whose bytes lie in two
        pieces waits for its end; bytes that are no UTF-8 become U+FFFD."""
        state, ids = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(packed, "<u4")
        for at in range(0, len(ids), ids_at_once):
            yield state.decode(self.bytes_of(ids[at:at + ids_at_once]))
        yield state.decode(b"", True)


@lru_cache(1)
def encoder_of(file_name: str, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of a vocabulary that was sent to the executors; one per Python worker."""
    return Encoder(load_ranks(SparkFiles.get(file_name)), remembered)


def vocabulary_file(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> str:
    """Sends the vocabulary to every executor, present and future, and returns its name there."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return name


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text",
                     remembered: int = REMEMBERED_BESIDE_OTHERS) -> DataFrame:
    """One row per input row: id, `ids` (packed, see Encoder), `n_tokens` and
    `round_trip`, whether decoding gives the text back. Null and empty texts
    have no ids."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary, remembered)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [encoder.encode(t) for t in texts]
                same = ["".join(encoder.decode(i)) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(same)],
                    [id_col, "ids", "n_tokens", "round_trip"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(encode, f"`{id_col}` {kind}, ids binary, n_tokens long, round_trip boolean")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the text
    that they decode to; made where the ids are, so that neither is moved."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, back = encoder.encode(text.as_py()), hashlib.sha256()
                for piece in encoder.decode(ids):
                    back.update(piece.encode())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), back.hexdigest()))
            n, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(documents(spark, root), vocabulary_file(spark))
