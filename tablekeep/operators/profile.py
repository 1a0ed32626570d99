"""Small reusable operators: counts per derived key, top groups, unions of
loads, sorted distinct keys, work still pending, totals with a rollup, and
batch stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_counts(df: DataFrame, expr: Column, name: str = "group_code") -> DataFrame:
    """Rows per derived key (a null key forms its own group). Counted
    map-side first, so a hot key costs no more than any other."""
    return df.groupBy(expr.alias(name)).agg(F.count(F.lit(1)).alias("rows"))


def largest_groups(df: DataFrame, expr: Column, k: int | None = None,
                   name: str = "group_code") -> DataFrame:
    """Groups by falling size, ties by name, with rank from 1; the first k
    when k is given. The ranking window runs over the k rows left by the
    top-k, or over the per-group counts, never over the rows."""
    counts = group_counts(df, expr, name)
    order = [F.desc("rows"), F.asc(name)]
    top = counts.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name, "rows")


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate loads by column name, keeping every duplicate."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of the columns in ascending (code point) order."""
    return df.select(*cols).distinct().orderBy(*cols)


def pending_work(df: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among the finished keys (left anti join; the
    finished side is reduced to its distinct keys first)."""
    return df.join(done.select(key).distinct(), key, "left_anti")


def export_totals(batches: DataFrame, by: str) -> DataFrame:
    """Batches, written and rejected rows per partition plus one overall row
    (partition null, is_total true), in one ROLLUP aggregation."""
    out = batches.rollup(by).agg(
        F.grouping(by).alias("_g"), F.count(F.lit(1)).alias("batches"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"))
    return out.select(by, (F.col("_g") == 1).alias("is_total"), "batches", "rows_written", "rows_rejected")


def stamp_batch(df: DataFrame, origin: str, run_ts: str, line_col: str, batch_rows: int) -> DataFrame:
    """Add origin_label, run_time (run_ts as UTC text with +00:00) and a
    zero-padded batch_label from the line number."""
    run_time = F.concat(F.date_format(F.lit(run_ts).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss"),
                        F.lit("+00:00"))
    batch = F.floor((F.col(line_col) - 1) / F.lit(batch_rows)) + 1
    label = F.when(F.col(line_col).isNotNull(), F.format_string("batch_%05d", batch.cast("bigint")))
    return df.withColumn("origin_label", F.lit(origin)).withColumn("run_time", run_time) \
        .withColumn("batch_label", label)
