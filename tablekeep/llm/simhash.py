"""Near copies by SimHash. A document's fingerprint is the majority of its
shingles' hash bits; fingerprints that differ in few bits link their documents.

Links are found by multi-index hashing: two fingerprints within the distance
differ in at most a small share of it in one of their segments. So every
fingerprint looks up the values around its own segments in tables of segment
values, and whole fingerprints are compared only where such a lookup hits.

These tables grow with the documents, so joins sort both sides (`merge`): a
broadcast would pass a whole table through the driver's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, written
from tablekeep.llm.components import component_roots

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16  # of one text, which bounds the memory for long ones


def fingerprint(text: bytes, size: int) -> int:
    """The fingerprint of lower-cased UTF-8 text over its `size`-word shingles,
    repeats included. Fewer words make one shingle; no words give 0."""
    words = text.split()
    if not words:
        return 0
    size = min(size, len(words))
    spaced = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.concatenate([[0], after[:-1]])[:len(words) - size + 1], after[size - 1:] - 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(spaced[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, size: int = 4, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id and fingerprint `fp`, as a signed 64-bit number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", size) for t in pc.ascii_lower(batch.column(1)).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])
    return docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of `count` segments that are as equal as can be."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _own_keys(segments: list[tuple[int, int]]) -> list[Column]:
    """The fingerprint's value in each segment, tagged with the segment."""
    value = lambda low, width: F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(2**width - 1))
    return [value(low, width) + F.lit(i << 40) for i, (low, width) in enumerate(segments)]


def _near_keys(segments: list[tuple[int, int]], radius: int) -> Column:
    """Keys of all values within `radius` bits of the fingerprint's own segments.

    Values an odd number of bits apart have different parity, so it is enough
    that those of odd parity look for the others."""
    def ball(key: Column, width: int) -> Column:
        flips = {parity: [sum(1 << b for b in bits) for r in range(radius + 1) if r % 2 == parity
                          for bits in combinations(range(width), r)] for parity in (0, 1)}
        around = lambda masks: F.transform(F.lit(masks).cast("array<long>"), lambda mask: key.bitwiseXOR(mask))
        odd = F.bit_count(key.bitwiseAND(F.lit(2**width - 1))) % 2 == 1
        return F.when(odd, around(flips[0] + flips[1])).otherwise(around(flips[0]))
    return F.explode(F.flatten(F.array(*[ball(key, width) for key, (_, width) in zip(_own_keys(segments), segments)])))


def _within(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def linked_fingerprints(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """`node` and `root` for every fingerprint that reaches a smaller one over
    links of at most `distance` differing bits. `prints` has distinct `fp`, at
    most 32 bits a segment, and `copies`, the number of documents with each.

    First every lookup meets only the commonest fingerprint of the list it
    hits, which joins most near copies of a text. After that only fingerprints
    in different components meet: those outside a list's main component meet
    the whole list, those inside it meet the ones outside. So a large group of
    near copies is never paired with itself."""
    parts = _segments(segments)
    radius = distance // segments
    index = prints.select("fp", "copies", F.explode(F.array(*_own_keys(parts))).alias("key"))
    heads = written(index.groupBy("key").agg(F.max(F.struct("copies", "fp"))["fp"].alias("head")), "segment-heads")
    probes = prints.select("fp", _near_keys(parts, radius).alias("key"))
    links = probes.join(heads.hint("merge"), "key").filter(F.col("fp") != F.col("head")).filter(_within("fp", "head", distance))
    roots = component_roots(written(links.select(F.col("fp").alias("a"), F.col("head").alias("b")).distinct(), "fingerprint-links"))

    placed = written(prints.join(roots.hint("merge"), F.col("fp") == F.col("node"), "left").select(
        "fp", "copies", F.coalesce("root", "fp").alias("root")), "fingerprint-roots")
    members = placed.select("fp", "root", F.explode(F.array(*_own_keys(parts))).alias("key")).join(
        heads.join(placed.select(F.col("fp").alias("head"), F.col("root").alias("main")).hint("merge"), "head").select("key", "main").hint("merge"), "key")
    members = written(members, "segment-lists")
    mains = members.groupBy("key").agg(F.first("main").alias("main"), F.max(F.col("root") != F.col("main")).alias("mixed"))
    inside = F.col("root") == F.col("main")
    # A list is read whole (0) by those outside its main component, and without that component (1) by those inside.
    lists = members.select("key", F.col("fp").alias("b"), F.col("root").alias("broot"), F.explode(
        F.when(inside, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("part"))
    probes = placed.select("fp", "root", _near_keys(parts, radius).alias("key")).join(mains.hint("merge"), "key").filter(~inside | F.col("mixed")).select(
        "key", "fp", "root", inside.cast("int").alias("part"))
    more = probes.join(lists.hint("merge"), ["key", "part"]).filter(F.col("root") != F.col("broot")).filter(_within("fp", "b", distance))
    more = written(more.select(F.col("root").alias("a"), F.col("broot").alias("b")).distinct(), "fingerprint-links")
    return component_roots(more.union(roots.select("node", "root")))


def near_copies(docs: DataFrame, size: int = 4, distance: int = 4, segments: int = 3,
                id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, `fingerprint` (16 hexadecimal digits) and `component_id`,
    the smallest id reached over links, its own included.

    A-Z count as a-z. Null, empty and wordless texts have fingerprint zero and
    link like any other. Equal fingerprints are compared once, however many
    rows have them. Repeated rows and ids each keep their row; a null id is
    never the smallest. An empty table gives no rows."""
    rows = written(fingerprints(docs, size, id_col, text), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("id").alias("least"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = linked_fingerprints(prints.select("fp", "copies"), distance, segments)
    placed = prints.join(roots.hint("merge"), F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    placed = written(placed, "fingerprint-components")
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return rows.join(named.hint("merge"), "fp").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and which near copies belong together."""
    return near_copies(documents(spark, root))
