"""Mixing sources to target weights: words are summed by source and hash
bucket, the bucket where a source's budget ends is refined, and a document is
taken when its hash lies below the threshold found. Nothing is sorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, text_of, words_of, written

BUCKETS = 1024  # per level: all levels together tell documents apart down to 30 bits of their hash
LEVELS = 3
MAX_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("s"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Weights for sources in code-point order, null last, repeating the given ones.
    The table has one row per source."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (order % len(weights)).cast("int")))


def source_targets(weighted: DataFrame, share: float = 1.0, most: int = MAX_REPEATS) -> DataFrame:
    """Adds `target`: the weighted share of all words, at most `most` times the
    source's own; what a full source leaves is shared again by weight.

    Sources fill up in order of cap per weight, so the level at which sharing
    stops is found with running sums over the sources instead of repeated rounds."""
    cap = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    return (weighted.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap, F.col("_level") * F.col("weight"))).drop("_level"))


def _digit(level: int) -> Column:
    """The hash's bucket number at one level of refinement."""
    return F.shiftright("h", 50 - 10 * level).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def draw() -> Column:
    """The 60-bit hash that decides about a document."""
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**60 - 1)).alias("h")


def mix_plan(docs: DataFrame, share: float = 1.0, weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The documents without text (`doc_id`, `source`, `size` in words, `h`),
    and one row per source with its size, target and thresholds.

    A source smaller than its target gives whole rounds of all its documents,
    and the rest by hash; a null source is a source of its own. Repeated rows
    are decided alike, and reruns agree."""
    slim = written(docs.select("doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size"), draw()), "mix-sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(cycled_weights(sizes, weights), share)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.withColumn("rounds", rounds.cast("int")).withColumn(
        "left", F.col("target") - F.col("rounds") * F.col("source_size")).withColumn("cut", F.lit(0).cast("long"))
    plan = written(plan.withColumnRenamed("source", "s"), "mix-plan")

    for level in range(LEVELS):
        # Only documents in the buckets where budgets end are looked at again.
        inside = slim.join(F.broadcast(plan.select("s", "cut")), _same_source()).filter(
            F.shiftright("h", 60 - 10 * level) == F.shiftright("cut", 60 - 10 * level))
        buckets = inside.groupBy("s", _digit(level).alias("b")).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("s").orderBy("b"))
        ends = buckets.withColumn("upto", upto).withColumnRenamed("s", "bs").join(
            F.broadcast(plan.select("s", "left")), F.col("bs").eqNullSafe(F.col("s")))
        fits = F.col("upto") <= F.col("left")
        ends = ends.groupBy("bs").agg(F.coalesce(F.max(F.when(fits, F.col("b"))) + 1, F.lit(0)).alias("full"),
                                      F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("used"))
        plan = written(plan.join(F.broadcast(ends), F.col("s").eqNullSafe(F.col("bs")), "left").select(
            "s", "source_size", "target", "rounds", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.col("cut") + F.coalesce("full", F.lit(0)).cast("long") * F.lit(2 ** (50 - 10 * level))).alias("cut")),
            "mix-plan")

    # What is left is less than the next document; the one nearest in size fills it, if that helps.
    gap = F.abs(F.col("size") - F.col("left"))
    extra = slim.join(F.broadcast(plan), _same_source()).filter((F.col("h") >= F.col("cut")) & (gap < F.col("left"))).groupBy(
        "s").agg(F.min(F.struct(gap.alias("gap"), "h"))["h"].alias("extra")).withColumnRenamed("s", "es")
    return slim, plan.join(F.broadcast(extra), F.col("s").eqNullSafe(F.col("es")), "left").drop("es", "left")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds `copies`, the number of times that the mix takes a row (0 to 3)."""
    drawn = (F.col("h") < F.col("cut")) | F.col("h").eqNullSafe(F.col("extra"))
    copies = F.least(F.col("rounds") + F.when(drawn, 1).otherwise(0), F.lit(MAX_REPEATS))
    return rows.join(F.broadcast(plan), _same_source()).withColumn("copies", copies)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    rows, plan = mix_plan(documents(spark, root))
    return with_copies(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns only."""
    _, plan = mix_plan(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", draw())
    return with_copies(rows, plan).filter("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
