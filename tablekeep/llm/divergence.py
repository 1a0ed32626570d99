"""How far the sources of a language differ in the words they use.

Documents are counted by white-space chunks, and each chunk that occurs
anywhere is cut into terms once. Its terms are joined back to the counts, so the
cutting costs as much as the vocabulary, not as much as the text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, written

TERM = r"([^\x00-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_AT_ONCE = 5_000_000  # that a task counts together before it passes them on
BITMAP_WORDS = 1 << 18  # of 64 bits: 4 MB, whatever the input size
ROWS_AT_ONCE = 50_000
CELLS_AT_ONCE = 1 << 21  # of a table of terms by sources, compared in one task
SCALE, SMOOTHING = 1_000_000_000, 5


def _chunk_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Rows of (lang, chunk) from each task: in how many of its documents (`docs`)
    the chunk is, and how often (`n`) in which `source`. A document is in one
    row per chunk only, so all of these add up. `ids` number the documents
    within their `part`, four bytes each, while they are fewer than `least_docs`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, words, docs, n = defaultdict(count().__next__), [], [], 0  # each chunk has a number, in order of appearance
        for batch in batches:
            for lang, source, number, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                found = text.split()
                if found:
                    words.append(np.fromiter(map(chunks.__getitem__, found), np.int64, len(found)))
                    docs.append((lang, source, number))
                    n += len(found)
                if n > WORDS_AT_ONCE:
                    yield from _counted(chunks, words, docs, least_docs)
                    chunks, words, docs, n = defaultdict(count().__next__), [], [], 0
        if docs:
            yield from _counted(chunks, words, docs, least_docs)
    return docs.select("lang", "source", F.monotonically_increasing_id(), F.col("text").cast("binary")).mapInArrow(
        run, "lang string, chunk string, docs long, uses array<struct<source: string, n: long>>, part long, ids binary")


def _counted(chunks: dict[bytes, int], words: list[np.ndarray], docs: list[tuple[str, str, int]], least_docs: int) -> Iterator[pa.RecordBatch]:
    """The rows of `_chunk_counts` for documents given as their chunks' numbers.
    One sort by chunk, language, source and document brings together all that is counted."""
    order = sorted(range(len(docs)), key=docs.__getitem__)
    names = [sorted({d[i] for d in docs}) for i in (0, 1)]
    places = [{name: k for k, name in enumerate(n)} for n in names]
    lang, source = (np.array([places[i][docs[d][i]] for d in order]) for i in (0, 1))
    number = np.array([docs[d][2] for d in order], np.int64)
    found = np.concatenate([words[d] * len(docs) + place for place, d in enumerate(order)])
    found.sort()
    pair = np.flatnonzero(np.diff(found, prepend=-1))  # where another document or chunk begins
    times = np.diff(pair, append=len(found))
    chunk, doc = np.divmod(found[pair], len(docs))
    new_row = np.diff(chunk * len(names[0]) + lang[doc], prepend=-1) != 0
    row = np.flatnonzero(new_row)
    use = np.flatnonzero(new_row | (np.diff(source[doc], prepend=-1) != 0))
    size = np.diff(row, append=len(pair))
    few = size < least_docs
    starts = np.append(np.searchsorted(use, row), len(use)).astype(np.int32)
    ids = (number[doc[np.repeat(few, size)]] & (2**33 - 1)).astype(np.int32)
    ends = np.concatenate([[0], 4 * np.cumsum(np.where(few, size, 0))]).astype(np.int32)
    taken = lambda values, which: pa.array(values, pa.string()).take(pa.array(which))
    batch = pa.RecordBatch.from_arrays([
        taken(names[0], lang[doc[row]]), taken(chunks, chunk[row]), pa.array(size),
        pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(
            [taken(names[1], source[doc[use]]), pa.array(np.add.reduceat(times, use))], ["source", "n"])),
        pa.array(np.full(len(row), number[0] >> 33)),
        pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
        ["lang", "chunk", "docs", "uses", "part", "ids"])
    yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(row), ROWS_AT_ONCE))


def _listed(counts: DataFrame, chunks: DataFrame) -> DataFrame:
    """The rows whose (lang, chunk) may be among the given ones, and few others.
    A bitmap of fixed size tells, so rows are dropped before they are shuffled."""
    bit = F.pmod(F.xxhash64("lang", "chunk"), F.lit(BITMAP_WORDS * 64))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = chunks.groupBy(F.floor(bit / 64).alias("place")).agg(F.bit_or(mask).alias("bits"))
    return counts.join(F.broadcast(bitmap), F.floor(bit / 64) == F.col("place")).filter(
        F.col("bits").bitwiseAND(mask) != 0).drop("place", "bits")


def _kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """The terms that at least `least_docs` documents of a language have, with
    the chunks that hold them and how many `times` each does.

    A term has at least the documents of its commonest chunk and at most those
    of all its chunks together. Only terms for which that leaves the answer open
    have their documents told apart, and those are few documents each chunk."""
    # All languages of a chunk meet in one task, which cuts it into terms once.
    totals = counts.select("lang", "chunk", "docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
    # With a plain explode, Spark would also cut the chunk of every row of `counts`, to drop those without terms early.
    cut = totals.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs")).select(
        "chunk", "langs", F.explode_outer(F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), 1)).alias("term"))
    chunks = written(cut.filter("term is not null").select("chunk", "term", F.inline("langs")), "chunk-terms")
    bounds = written(chunks.groupBy("lang", "term").agg(F.max("docs").alias("low"), F.sum("docs").alias("high")).filter(
        F.col("high") >= least_docs), "term-bounds")
    known = chunks.join(bounds, ["lang", "term"]).select("lang", "chunk", "term", (F.col("low") >= least_docs).alias("sure"))
    known = written(known.groupBy("lang", "chunk", "term", "sure").agg(F.count("*").alias("times")), "known-terms")
    unsure = known.filter("not sure").select("lang", "chunk", "term")
    apart = _listed(counts.select("lang", "chunk", "part", "ids"), unsure).join(unsure, ["lang", "chunk"]).select(
        "lang", "term", "part", "ids", F.explode_outer(F.sequence(F.lit(1), F.length("ids"), F.lit(4))).alias("at"))
    enough = apart.select("lang", "term", "part", F.substring("ids", F.col("at"), F.lit(4)).alias("id")).distinct().groupBy("lang", "term").agg(F.count("*").alias("docs"))
    enough = enough.filter(F.col("docs") >= least_docs).select("lang", "term")
    return known.filter("sure").drop("sure").union(known.filter("not sure").drop("sure").join(enough, ["lang", "term"]).select(
        "lang", "chunk", "term", "times"))


def _share(count: Column) -> Column:
    """The smoothed share of a term in its group, in billionths: exact, since
    the product may exceed 64 bits."""
    whole = lambda c: c.cast("decimal(20,0)")
    part = F.lit(SCALE).cast("decimal(11,0)") * whole(count + SMOOTHING)
    return F.lit(1).cast("long") + F.call_function("div", part, whole(F.col("words") + SMOOTHING * F.col("kept")))


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of the differences between every two sources of a language over all
    kept terms (`lang`, `source`, `item`, `value`). Terms are dealt to parts of
    bounded size; each part compares its terms for all sources at once."""
    def compare(ours: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        terms = ours["term"].combine_chunks().dictionary_encode()
        table = np.tile(sources["absent"].to_numpy(), (len(terms.dictionary), 1))
        if len(terms):
            table[terms.indices.to_numpy(), [place[s] for s in ours["source"].to_pylist()]] = ours["share"].to_numpy()
        values = np.concatenate([np.abs(table - table[:, i:i + 1]).sum(0) for i in range(len(names))])
        lang = sources["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(values), pa.string()), "source": np.repeat(names, len(names)).tolist(),
                         "item": names * len(names), "value": pa.array(values, pa.int64())})
    parts = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.first("kept") / CELLS_AT_ONCE).cast("int").alias("parts"))
    dealt = shares.join(parts, "lang").select("lang", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"), "source", "term", "share")
    everywhere = groups.join(parts, "lang").select("lang", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "source", "absent")
    return dealt.groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part")).applyInArrow(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Per group (`lang`, `source`) its distance to each other source of the
    language (part `pair`), and the terms it uses more than the language as a
    whole (part `term`, the first `top_terms`), ranked by falling `value`.

    Terms are runs of letters and of all characters beyond ASCII, with A-Z
    lower-cased; those found in fewer than `least_docs` documents of a language
    are left out. Null texts, languages and sources count as ''. Repeated rows
    count each; ties are ranked by the item in UTF-8 order. A group without
    terms still has its pairs; an empty table gives no rows."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(_chunk_counts(docs, least_docs), "chunk-counts")
    kept = written(_kept_terms(counts, least_docs), "kept-terms")
    uses = _listed(counts.select("lang", "chunk", "uses"), kept).join(kept.hint("shuffle_hash"), ["lang", "chunk"]).select(
        "lang", "term", "times", F.explode_outer("uses").alias("use"))
    used = written(uses.groupBy("lang", "use.source", "term").agg(
        F.sum(F.col("use.n") * F.col("times")).alias("n")), "term-counts")

    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["words", "kept"])
    groups = written(groups, "source-groups")
    present = used.join(groups, ["lang", "source"]).select("lang", "source", "term", _share(F.col("n")).alias("share"))
    present = written(present, "term-shares")

    vocal = groups.filter("kept > 0").withColumn("absent", _share(F.lit(0)))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = others.join(_source_distances(present, vocal), ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    whole = groups.groupBy("lang").agg(F.sum("words").alias("words"), F.first("kept").alias("kept"))
    usual = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang").select("lang", "term", _share(F.col("n")).alias("usual"))
    more = present.join(usual, ["lang", "term"]).filter("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"), F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(*columns).union(
        more.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of the documents differ most, and by which terms."""
    return source_divergence(documents(spark, root))
