"""Operators on small hand-made tables: the worked cases and invariants."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekeep.operators.dedup import dedup_by_key
from tablekeep.operators.numbering import (dense_ids, ordered_positions, previous_row,
                                           running_agg)
from tablekeep.operators.progress import row_budget, stall_streak
from tablekeep.operators.rules import exclude_prefixes, exclude_values, reject_reason, rule_funnel
from tablekeep.plans.ledger import completion_summary
from tablekeep.sources.exports import shard_of

from comparing import rows


def test_dedup_smallest_non_blank(spark):
    df = spark.createDataFrame([("a", None), ("a", " "), ("a", "y"), ("a", "x"), ("b", "")], "k string, v string")
    assert rows(dedup_by_key(df, ["k"], ["v"])) == [("a", "x"), ("b", None)]


def test_exclusions(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "v string")
    assert rows(exclude_values(df, "v", ["x"])) == [("y",)]
    df2 = spark.createDataFrame([("Brand#1",), ("Brand#12",), ("Brand#2",), (None,)], "v string")
    assert rows(exclude_prefixes(df2, "v", ["Brand#1"])) == [("Brand#2",)]


def test_reject_reason_null_counts_as_failed(spark):
    df = spark.createDataFrame([(5,), (-1,), (None,), (50,)], "q int")
    rules = [("negative", F.col("q") < 0), ("too_big", F.col("q") > 10)]
    got = [r[0] for r in df.select(reject_reason(rules)).collect()]
    assert got == [None, "negative", "negative", "too_big"]
    funnel = dict((r.outcome, r.rows) for r in rule_funnel(df, rules).collect())
    assert funnel == {"seen": 4, "passed": 1, "negative": 2, "too_big": 1}
    assert funnel["passed"] + funnel["negative"] + funnel["too_big"] == funnel["seen"]


def test_row_budget(spark):
    df = spark.createDataFrame([(1, 4), (2, 4), (3, 4)], "d int, n int")
    assert [r.admitted for r in row_budget(df, "d", "n", 6).orderBy("d").collect()] == [4, 2, 0]


def test_stall_streak(spark):
    df = spark.createDataFrame([("j", 1, 0, 5), ("j", 2, 5, 5), ("j", 3, 5, 4), ("j", 4, 4, 9)],
                               "job string, run_no int, i int, f int")
    out = stall_streak(df, ["job"], [F.col("run_no")], F.col("f") <= F.col("i"))
    assert [r.runs_without_progress for r in out.orderBy("run_no").collect()] == [0, 1, 2, 0]


def test_shards(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "row_id")
    got = df.groupBy(shard_of(F.col("row_id"), 3).alias("s")).count().orderBy("s").collect()
    assert [r["count"] for r in got] == [3, 3, 1]


def test_completion_by_keys(spark):
    groups = spark.createDataFrame([("a",), ("b",)], "group_code string")
    latest = spark.createDataFrame([("a", "completed"), ("c", "completed")], "partition_key string, status string")
    assert completion_summary(groups, latest).first()["completed"] is False
    none = spark.createDataFrame([], "group_code string")
    assert completion_summary(none, latest).first()["completed"] is False
    both = spark.createDataFrame([("a", "completed"), ("b", "completed")], "partition_key string, status string")
    assert completion_summary(groups, both).first()["completed"] is True


def test_dense_ids_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    for parts in (1, 3, 16):
        out = dense_ids(base.repartition(parts), [F.col("k")])
        got = [(r.k, r.row_id) for r in out.collect()]
        assert sorted(i for _, i in got) == list(range(1, 5001))
        assert all(i == k + 1 for k, i in got)


def test_positions_hot_group_and_nulls(spark):
    # one group holds most rows; a null group and repeated rows are included
    data = [("hot", i % 50) for i in range(3000)] + [("cold", 1), ("cold", 1), (None, 3), (None, 2)]
    df = spark.createDataFrame(data, "g string, o int")
    out = ordered_positions(df, ["g"], [F.col("o")])
    w = Window.partitionBy("g").orderBy("o")
    ref = df.withColumn("pos", F.row_number().over(w))
    assert rows(out.select("g", "o", "pos")) == rows(ref.select("g", "o", "pos"))


def test_running_agg_and_previous_row(spark):
    df = spark.range(1, 2001).select(F.lit("a").alias("g"), F.col("id").alias("pos"),
                                     (F.col("id") % 7).alias("v"))
    out = running_agg(df, ["g"], "pos", F.col("v"), "sum", "cum", bucket_rows=64)
    w = Window.partitionBy("g").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("cum", F.sum("v").over(w))
    assert rows(out.select("g", "pos", "cum")) == rows(ref.select("g", "pos", "cum"))
    # a null group, and null values, also where a bucket ends
    df = df.union(df.select(F.lit(None), "pos", F.when(F.col("pos") % 64 > 0, F.col("v"))))
    ref2 = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("pos")))
    for size in (1, 64, 1 << 20):
        prev = previous_row(df, ["g"], "pos", ["v"], bucket_rows=size)
        assert rows(prev) == rows(ref2)


def test_positions_return_only_kept_columns(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, None)], "g string, o int, v string")
    out = ordered_positions(df, ["g"], [F.col("o")], keep=["v"])
    assert out.columns == ["g", "v", "pos"]
    assert rows(out) == [("a", "x", 2), ("a", "y", 1), ("b", None, 1)]


def test_positions_split_many_copies_of_one_row(spark):
    # a third of the rows are copies of one row: they must not all land in
    # one range partition, and still take positions 1 to n
    hot = spark.range(3000).select(F.lit(7).alias("g"), F.lit("same").alias("v"))
    rest = spark.range(6000).select((F.col("id") % 5).alias("g"), F.col("id").cast("string").alias("v"))
    out = ordered_positions(hot.unionByName(rest), ["g"], [F.col("v")], partitions=8)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000
    got = {r.g: (r.n, r.lo, r.hi, r.d) for r in out.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
        F.count_distinct("pos").alias("d")).collect()}
    assert got == {**{g: (1200, 1, 1200, 1200) for g in range(5)}, 7: (3000, 1, 3000, 3000)}


def test_handle_prefix_on_key_equals_handle_test(spark, odd):
    from tablekeep.operators.keys import handle_starts_with, with_key
    df = with_key(spark.read.parquet(f"{odd}/intake_rows.parquet")).select("_key", "_handle")
    for p in ["ta", "vo", "a", "ab1:", ":", ""]:
        same = df.filter(~handle_starts_with(p).eqNullSafe(F.col("_handle").startswith(p)))
        assert same.count() == 0, p
