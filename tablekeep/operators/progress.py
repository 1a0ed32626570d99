"""Running totals over ordered logs: export progress, stall streaks, and a
row budget admitted in order up to a cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.operators.numbering import ordered_positions, running_agg


def row_budget(batches: DataFrame, order: str, rows: str, cap: int,
               out: str = "admitted") -> DataFrame:
    """Admit batches in order up to cap rows, cutting the one that crosses it:
    admitted = max(0, min(rows, cap - rows of earlier batches)). Meant for a
    table of batch counts (one row per batch), not for raw rows."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(rows).over(w), F.lit(0))
    return batches.select(order, rows, F.greatest(F.lit(0), F.least(F.col(rows), F.lit(cap) - before))
                          .cast("bigint").alias(out))


def running_progress(batches: DataFrame, by: Sequence[str], order: str, rows: str) -> DataFrame:
    """Cumulative rows after each batch, and status 'completed' on the last
    batch of its group, else 'processing'. A group's window holds one row
    per batch (rows / batch size), so its size stays small."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = Window.partitionBy(*by)
    return (batches.withColumn("cum_rows", F.sum(rows).over(w).cast("bigint"))
            .withColumn("status", F.when(F.col(order) == F.max(order).over(last), "completed")
                        .otherwise("processing")))


def stall_streak(runs: DataFrame, by: Sequence[str], order: Sequence[Column],
                 stalled: Column, out: str = "runs_without_progress") -> DataFrame:
    """After each run, the number of consecutive runs without progress up to
    it; a run with progress resets it to 0.

    streak = position - position of the last run with progress (0 if none).
    Positions come from a range-partitioned sort and the running max from a
    bucketed window, so one job with most of the runs is split over tasks.
    """
    pos = ordered_positions(runs.withColumn("_stalled", stalled), list(by), list(order), "_pos")
    reset = F.when(~F.col("_stalled"), F.col("_pos")).otherwise(F.lit(0))
    scanned = running_agg(pos, list(by), "_pos", reset, "max", "_last_reset")
    return (scanned.withColumn(out, (F.col("_pos") - F.coalesce(F.col("_last_reset"), F.lit(0)))
                               .cast("bigint"))
            .drop("_stalled", "_last_reset"))
