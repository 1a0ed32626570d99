"""Repeated passages across documents: every byte covered by a string of 50
bytes that a document with a smaller id has too is found and removed.

Suffixes are never sorted as a whole. Each 50-byte string belongs to the
smallest hash among its 16-byte parts, so equal strings meet under the same
hash, and neighbouring strings with the same one travel as one run of text.
Only runs whose hash occurs in several documents are compared."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, written
from tablekeep.llm.shingles import BYTES_AT_ONCE, mix

PART = 16


def runs(texts: pa.Array, length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text its bytes, and the hash, first start and last start of each run
    of `length`-byte strings. Null and shorter texts have no runs."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    every = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = min(len(texts), max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1))
        data, bounds = every[ends[at]:ends[upto]], ends[at:upto + 1] - ends[at]
        least = np.zeros(0, np.uint64)
        if len(data) >= length:
            part, factor = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
            for width in (1, 2, 4, 8):
                part = part[:-width] * np.uint64(factor) + part[width:]
                factor = factor * factor % 2**64
            least, width, places = mix(part), 1, length - PART + 1
            while width < places:
                step = min(width, places - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
        changes = np.flatnonzero(least[1:] != least[:-1]) + 1
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            last = end - length
            if last < start:
                yield data[start:end].tobytes(), least[:0], bounds[:0], bounds[:0]
                continue
            inside = changes[np.searchsorted(changes, start, "right"):np.searchsorted(changes, last, "right")]
            firsts = np.concatenate([[start], inside])
            yield data[start:end].tobytes(), least[firsts], firsts - start, np.append(inside - 1, last) - start
        at = upto


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """The distinct run hashes of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [np.unique(hashes) for _, hashes, _, _ in runs(part.column(1), length)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["mark", "id"])
    return docs.mapInArrow(run, "mark long, id long")


def _shared_runs(marked: DataFrame, length: int) -> DataFrame:
    """The text of those runs whose hash other documents have too."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, marks, (text, hashes, first, last) in zip(part.column(0).to_pylist(), part.column(2), runs(part.column(1), length)):
                    shared = np.isin(hashes, marks.values.to_numpy().view(np.uint64))
                    rows += [(h, doc_id, a, text[a:b + length]) for h, a, b in zip(
                        hashes[shared].view(np.int64).tolist(), first[shared].tolist(), last[shared].tolist())]
                if rows:
                    mark, ids, start, text = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(ids), pa.array(start), pa.array(text, pa.binary())],
                                                     ["mark", "id", "start", "run"])
    return marked.mapInArrow(run, "mark long, id long, start long, run binary")


def _repeated(shared: DataFrame, length: int) -> DataFrame:
    """Byte ranges (id, start, end) that a smaller id has too. Runs arrive by
    hash and id, so whoever has a string first has the smallest id; what is
    remembered are the different strings of one hash, however many copies."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, owner, whole = None, {}, {}
        for batch in batches:
            rows = []
            for mark, doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if mark != current:
                    current, owner, whole = mark, {}, {}
                if whole.setdefault(text, doc_id) < doc_id:
                    rows.append((doc_id, start, start + len(text)))
                    continue
                for at in range(len(text) - length + 1):
                    if owner.setdefault(text[at:at + length], doc_id) < doc_id:
                        if rows and rows[-1][0] == doc_id and start + at <= rows[-1][2] and rows[-1][1] <= start + at:
                            rows[-1] = doc_id, rows[-1][1], start + at + length
                        else:
                            rows.append((doc_id, start + at, start + at + length))
            ids, starts, ends = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, ends)], ["id", "start", "end"])
    return shared.repartition("mark").sortWithinPartitions("mark", "id").mapInArrow(run, "id long, start long, end long")


def repeated_ranges(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document (`id`, `text`) with repeats, `ranges`: the byte ranges found."""
    same = Window.partitionBy("mark")
    marks = _marks(docs, length).select("*", F.min("id").over(same).alias("lo"), F.max("id").over(same).alias("hi"))
    marks = written(marks.filter("lo < hi").groupBy("id").agg(F.collect_list("mark").alias("marks")), "shared-marks")
    shared = _shared_runs(docs.join(marks, "id").select("id", "text", "marks"), length)
    return _repeated(shared, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes)
    and `kept`, the bytes that remain.

    Ids are integers; rows with the same id do not count as repeats of each
    other. Null ids are left out, null texts count as empty."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).filter("id is not null")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for data, ranges in zip(part.column(1), part.column(2).to_pylist()):
                    data = data.as_py() or b""
                    kept, done, spans = [], 0, 0
                    for r in sorted(ranges or (), key=lambda r: r["start"]):
                        if r["start"] > done or not spans:
                            kept.append(data[done:r["start"]])
                            spans += 1
                        done = max(done, r["end"])
                    kept = b"".join([*kept, data[done:]])
                    rows.append((len(data), len(data) - len(kept), spans, kept))
                n, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 [id_col, "n_bytes", "n_removed", "n_spans", "kept"])
    found = repeated_ranges(docs, length)
    return docs.join(found, "id", "left").select("id", "text", "ranges").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
