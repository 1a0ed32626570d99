"""Sharding by sampled splitters: a size-weighted sample of keys gives quantile
boundaries, rows are range-partitioned between them, overfull ranges are
subdivided, and consecutive ranges fill shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, text_of, written

ROW_OVERHEAD = 16
RANGES = 256  # ranges between sampled boundaries; a plan constant, whatever the input size
SAMPLE = 50_000  # expected number of sampled keys
SUBRANGES = 4096  # most pieces that one overfull range is cut into


def _range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Index of the range that holds the key, by binary search as nested conditions."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key <= bounds[mid], _range_of(key, bounds[:mid], first)).otherwise(
        _range_of(key, bounds[mid + 1:], first + mid + 1))


def sized(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, stored size, text checksum and the key that orders rows: equal
    texts share it, so that copies lie together and compress well."""
    t = F.col(text)
    return docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(t), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text_of(text).cast("binary")).alias("crc"), F.xxhash64(t).alias("key"),
        F.xxhash64(F.col(id_col), F.lit("order")).alias("tie"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, size, text_crc32, shard and slot (0, 1, ...
    within the shard). Shard sizes differ by about one row's size.

    Null texts have size 16; null and repeated ids are ordinary rows. A text
    with very many copies makes an overfull range, which is cut by row id, so
    no task holds more than its share of rows."""
    rows = written(sized(docs, id_col, text), "shard-sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(1)).alias("total"))
    # Each row is drawn with a probability in proportion to its size.
    draw = F.pmod(F.xxhash64("tie", "key", F.lit("draw")), F.lit(2**40)) / F.lit(float(2**40))
    sample = rows.join(F.broadcast(total)).filter(draw * F.col("total") < F.col("size") * F.lit(SAMPLE))
    steps = [i / RANGES for i in range(1, RANGES)]
    bounds = sample.agg(F.percentile_approx("key", steps, 10_000)).first()[0] or []
    ranged = rows.withColumn("range", _range_of(F.col("key"), sorted(set(bounds))))

    # A range of more than twice its fair share of rows is cut further by the row's own hash.
    load = ranged.groupBy("range").agg(F.count("*").alias("n"))
    every = F.sum("n").over(Window.partitionBy())
    pieces = load.select("range", F.least(F.lit(SUBRANGES), F.when(
        F.col("n") * RANGES > 2 * every, F.ceil(F.col("n") * RANGES / every)).otherwise(1)).cast("long").alias("pieces"))
    ranged = ranged.join(F.broadcast(pieces), "range").withColumn("part", F.pmod("tie", "pieces"))

    # Running totals: within each part, carried over from the parts before it.
    carried = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(carried), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(carried), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "tie", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = (ranged.join(F.broadcast(offsets), ["range", "part"]).join(F.broadcast(total))
              .select("id", "size", "crc", (F.col("rows_before") + F.count("*").over(inside) - 1).alias("at"),
                      F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard")))
    placed = written(placed, "shard-rows")
    firsts = placed.groupBy("shard").agg(F.min("at").alias("first_at"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("at") - F.col("first_at")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return assign_shards(documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
