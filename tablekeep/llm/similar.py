"""Similar documents by an exact Jaccard join on word shingles.

Index lists hold, per rare shingle, the sets that have it among their first
ones, with its position; blocks of positions and sizes that cannot reach the
threshold are skipped. A set that is close to a list's most typical set takes
over that set's answers: only members that this leaves apart are compared.
That gives the components. Links run only inside them, so they are counted
there, between blocks of sets that are compared with each other in full."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, written
from tablekeep.llm.components import component_roots
from tablekeep.llm.shingles import mix, shingle_sets

BUCKETS = 1 << 20  # counters of how common shingles are: 4 MB, whatever the input size
BLOCKS = 16
SETS_AT_ONCE, SHINGLES_AT_ONCE = 1000, 1 << 20  # in a block of a component, on average
COLUMNS_AT_ONCE = 4096


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles and a 128-bit fingerprint of the
    set; besides, every task's counts of shingles by hash bucket, in blocks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "f1", "f2", "block", "counts"]
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), size):
                np.add.at(counts, found & np.uint64(BUCKETS - 1), 1)
                rows.append((len(found), found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)))
            n, f1, f2 = (np.array(c, np.uint64).view(np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(f1), pa.array(f2), pa.nulls(len(n), pa.int32()),
                                              pa.nulls(len(n), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(BLOCKS, pa.int64())] * 4, pa.array(range(BLOCKS), pa.int32()),
                                          pa.array([b.tobytes() for b in counts.reshape(BLOCKS, -1)], pa.binary())], names)
    return docs.mapInArrow(run, "id long, n long, f1 long, f2 long, block int, counts binary")


def _bucket_counts(table: DataFrame) -> np.ndarray:
    """The tasks' counts added up: a fixed number of counters over all shingles."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                             ["block", "counts"])
    blocks = table.filter("block is not null").select("block", "counts").repartition(BLOCKS, "block").mapInArrow(
        add, "block int, counts binary").collect()
    counts = np.zeros((BLOCKS, BUCKETS // BLOCKS), np.int64)
    for row in blocks:
        counts[row.block] = np.frombuffer(row.counts, np.int64)
    return np.minimum(counts.ravel(), 2**32 - 1).astype(np.uint32)


def _index_lists(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document its rarest shingles, as many as a similar set must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                n = len(found)
                common = shared.value[found & np.uint64(BUCKETS - 1)]
                first = np.argsort(common, kind="stable")[:n - (percent * n + 99) // 100 + 1 if n else 0]
                rarity = int(1e6 * (1 / common[first]).mean()) if n else 0
                for column, values in zip(columns, (found[first].view(np.int64), np.full(len(first), doc_id), np.full(len(first), n),
                                                    np.arange(len(first)), np.full(len(first), rarity))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])],
                    ["shingle", "id", "n", "at", "rarity"])
    return docs.mapInArrow(run, "shingle long, id long, n int, at int, rarity int")


def _may_reach(percent: int, a: str, b: str) -> Column:
    """Whether two sets that first meet at these positions can be similar enough."""
    n, m, at, bt = (F.col(c) for c in (f"{a}n", f"{b}n", f"{a}at", f"{b}at"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        (100 + percent) * F.least(n - at, m - bt) >= percent * (n + m))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are similar."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _count_links(sets: list[np.ndarray], copies: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Per set the copies of the others it is similar to. Sets of the first
    block meet those of the second, or each other where there is no second."""
    n = np.array([len(s) for s in sets])
    _, column, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = common[column] > 1  # a shingle that one set has alone is shared with none
    row, column = np.repeat(np.arange(len(sets)), n)[kept], (np.cumsum(common > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    x = np.flatnonzero(first)
    y = x if first.all() else np.flatnonzero(~first)
    both = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        has = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        has[row[part], column[part] - start] = 1
        both += has[x] @ has[y].T
    shared = both.astype(np.int64)
    similar = 100 * shared >= percent * (n[x][:, None] + n[y] - shared)
    links = np.zeros(len(sets), np.int64)
    if first.all():
        np.fill_diagonal(similar, False)
    else:
        links[y] = copies[x] @ similar
    links[x] = similar @ copies[y]
    return links


def _class_links(nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per class of equal sets (`id`, `n`, `copies`, `component_id`) the number
    of documents in other classes that it links with. A component is cut into
    blocks, and each pair of blocks is a group of its own, wherever it runs."""
    def count(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        blocks = group["block"].to_numpy()
        links = _count_links(list(shingle_sets(pa.concat_arrays(group["text"].chunks), size)), group["copies"].to_numpy(),
                             blocks == blocks.min(), percent)
        return pa.table({"id": group["id"], "links": pa.array(links)})
    blocks = nodes.groupBy("component_id").agg(F.ceil(F.greatest(
        F.count("*") / SETS_AT_ONCE, F.sum("n") / SHINGLES_AT_ONCE)).cast("int").alias("blocks"))
    placed = nodes.join(blocks, "component_id").select(
        "id", "copies", "component_id", "blocks", F.expr("int(pmod(xxhash64(id), blocks))").alias("block"))
    pairs = placed.join(texts, "id").select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "id", "copies", "text", "component_id", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    return pairs.groupBy("component_id", "x", "y").applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _components(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, ...]:
    """Per document (`id`, `text`) its `n` and `component_id`; the classes of
    equal sets; their further members; links that hold the components
    together, not all there are; and the texts of the linked sets."""
    table = written(_set_table(docs, size), "shingle-sets")
    sets = table.filter("id is not null").select("id", "n", "f1", "f2")
    first = sets.filter("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = written(sets.join(first.filter("copies > 1"), ["n", "f1", "f2"]).filter("id <> first").select("id", "first"), "equal-sets")

    # Each list starts with its most typical set: the one with the fewest shingles of its own.
    members = Window.partitionBy("shingle").orderBy("rarity", "id")
    head = lambda c: F.first(c).over(members).alias(f"h{c}")
    lists = _index_lists(docs, _bucket_counts(table), size, percent)
    lists = lists.select("*", head("id"), head("n"), head("at"), F.lead("id").over(members).alias("next"))
    lists = lists.filter("id <> hid or next is not null").drop("next")
    lists = written(lists.join(copies.select("id"), "id", "left_anti"), "index-lists")
    texts = written(docs.join(lists.select("id").distinct(), "id", "left_semi"), "listed-texts")

    first_of = copies.select(F.col("id").alias("hid"), "first")
    pairs = lists.filter("id <> hid").filter(_may_reach(percent, "", "h")).select("id", "hid").distinct().join(
        first_of, "hid", "left").select(F.col("id").alias("a"), F.coalesce("first", "hid").alias("b")).filter("a <> b").distinct()
    links = written(_similar(pairs, texts, size, percent), "links")
    roots = component_roots(links)

    # Lists whose members are all in one component need no more comparisons.
    rest = lists.select("shingle", "id", "n", "at").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    mixed = rest.groupBy("shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo <> hi").select("shingle")
    rest = written(rest.join(mixed, "shingle"), "open-lists")
    x, y = (rest.select("shingle", *[F.col(c).alias(p + c) for c in ("id", "n", "at", "root")]) for p in "xy")
    open_pairs = x.join(y, "shingle").filter(F.col("xroot") < F.col("yroot")).filter(_may_reach(percent, "x", "y")).select(
        F.col("xid").alias("a"), F.col("yid").alias("b")).distinct()
    more = written(_similar(open_pairs, texts, size, percent), "links")
    links = links.union(more)
    roots = component_roots(links.union(copies.toDF("a", "b")))
    found = sets.join(roots, F.col("id") == F.col("node"), "left").select("id", "n", F.coalesce("root", "id").alias("component_id"))
    return found, first, copies, links, texts


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, `n_shingles`, `component_id`: the smallest id reached by
    links between sets of which at least `percent` % of the union is shared,
    and `n_links`: with how many other documents it has such a link.

    Ids must be integers and unique. Null ids are left out; null, empty and
    wordless texts have no shingles and link with nothing. Equal sets are
    joined by fingerprint first, so copies cost no comparison."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    found, first, copies, links, texts = _components(docs, size, percent)
    found = written(found, "components")
    classes = first.select(F.col("first").alias("id"), "copies")
    linked = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    nodes = written(found.join(linked, "id").join(classes, "id"), "linked-sets")
    counts = classes.join(_class_links(nodes, texts, size, percent), "id", "left").select(
        F.col("id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).filter("n_links > 0")
    return found.join(copies, "id", "left").withColumn("class", F.coalesce("first", "id")).join(counts, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles,
    and with how many others each one does."""
    return similar_components(documents(spark, root), size=3, percent=90)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies, with their own columns only: of each
    group (5-word shingles, 80 %), the one with the smallest id stays."""
    groups = _components(docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null"), 5, 80)[0]
    return docs.join(groups.filter("id <> component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)
