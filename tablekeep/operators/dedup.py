"""Deduplication by key and the before/after report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.text import clean_value


def dedup_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with, per value column, the smallest (by code point)
    trimmed non-blank value, or null when there is none.

    Each value is reduced on its own, as in GROUP BY ... MIN(); partial
    aggregation folds repeats before the shuffle. Use survivor_rows for a
    whole row of one survivor instead.
    """
    return df.groupBy(*keys).agg(*[F.min(clean_value(v)).alias(v) for v in values])


def survivor_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The whole row with the smallest order_col per key (min_by, one pass)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.min_by(row, F.col(order_col)).alias("_r")).select("_r.*")


def dedup_report(df: DataFrame, key: str, by: str) -> DataFrame:
    """Per group: rows before, distinct keys after, and rows removed.

    The group must be a function of the key (every key in one group), so the
    distinct count is a two-level aggregation: per (group, key), then per group.
    """
    per_key = df.groupBy(by, key).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy(by)
            .agg(F.sum("_n").cast("bigint").alias("rows_before"),
                 F.count(F.lit(1)).cast("bigint").alias("rows_after"))
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))


def survivor_report(df: DataFrame, key: str, by: str, order_col: str) -> DataFrame:
    """Per value of ``by``: kept rows, survivors (smallest order_col per key)
    whose ``by`` it is, and rows removed. The key need not determine ``by``.

    Built as a union of the two counts and one aggregation, so a null group
    forms its own row without a null-safe join.
    """
    per_key_group = df.groupBy(key, by).agg(F.count(F.lit(1)).alias("_n"),
                                            F.min(order_col).alias("_m"))
    survivors = per_key_group.groupBy(key).agg(
        F.min_by(F.col(by), F.col("_m")).alias(by))
    before = per_key_group.select(by, F.col("_n").alias("_b"), F.lit(0).alias("_a"))
    after = survivors.select(by, F.lit(0).cast("bigint").alias("_b"), F.lit(1).alias("_a"))
    return (before.unionByName(after).groupBy(by)
            .agg(F.sum("_b").cast("bigint").alias("rows_before"),
                 F.sum("_a").cast("bigint").alias("rows_after"))
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))
