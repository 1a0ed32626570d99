"""Positions in a total order, without a single-task window.

A window with no PARTITION BY (or one whose partition is a hot key) runs in
one task. Here rows are range-partitioned on the full order instead, so a
large group spreads over many tasks; each row gets its index inside its
range partition, and a small table of per-partition counts supplies the
offset of each (partition, group). The indexed rows are checkpointed to the
shared checkpoint folder first, so recomputation after a lost executor sees
the same numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str],
                  prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[prefix + c])
    return cond


def ordered_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                      pos_col: str = "pos", partitions: int | None = None,
                      checkpoint: bool = True, keep: Sequence[str] | None = None) -> DataFrame:
    """Add pos: 1-based position of each row within its ``by`` group in
    ``order`` (ascending unless the Column says otherwise). Rows equal in
    every order column take consecutive positions in an arbitrary order.

    With ``keep``, only those columns and ``by`` are returned; the others
    serve the sort and are not written to the checkpoint."""
    columns = df.columns if keep is None else [*by, *keep]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a row id as the last sort key: rows equal in every order column (say,
    # many copies of one row) then have distinct keys, so range
    # partitioning can split them over tasks instead of sending all to one
    df = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(c) for c in by] + list(order) + [F.col("_tie")]
    ided = (df.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .select(*columns, F.monotonically_increasing_id().alias("_mid")))
    if checkpoint:
        ensure_checkpoint_dir(spark)
        ided = ided.checkpoint(eager=True)
    ided = (ided.withColumn("_pid", F.shiftright("_mid", 33))
            .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = ided.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_local").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(c).alias("_o_" + c) for c in ["_pid", *by]],
                             "_before", "_first")
    cond = (ided["_pid"] == offsets["_o__pid"]) & _null_safe_on(ided, offsets, by, "_o_")
    joined = ided.join(offsets, cond)
    pos = F.col("_before") + F.col("_local") - F.col("_first") + 1
    return (joined.withColumn(pos_col, pos.cast("bigint"))
            .drop("_mid", "_pid", "_local", "_before", "_first",
                  *["_o_" + c for c in ["_pid", *by]]))


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str = "row_id",
              checkpoint: bool = True) -> DataFrame:
    """Global ids 1 to N in ``order``, computed on all tasks."""
    return ordered_positions(df, [], order, id_col, checkpoint=checkpoint)


def batch_numbers(df: DataFrame, by: Sequence[str], order: Sequence[Column], rows: int,
                  batch_col: str = "batch_no", checkpoint: bool = True,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Fixed-size batches within each group, from 1: (pos - 1) div rows + 1."""
    out = ordered_positions(df, by, order, "_pos", checkpoint=checkpoint, keep=keep)
    return out.withColumn(batch_col, (F.floor((F.col("_pos") - 1) / F.lit(rows)) + 1)
                          .cast("bigint")).drop("_pos")


def running_agg(df: DataFrame, by: Sequence[str], pos_col: str, value: Column, how: str,
                out_col: str, bucket_rows: int = 1 << 20) -> DataFrame:
    """Running sum or max of ``value`` up to and including each row, in
    ``pos_col`` order within ``by`` (positions as from ordered_positions).

    The window runs per (group, bucket of bucket_rows positions), so no task
    holds more than bucket_rows rows of a group; a small table of bucket
    totals carries the value over from earlier buckets.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    b = df.withColumn("_bucket", F.floor((F.col(pos_col) - 1) / F.lit(bucket_rows)))
    b = b.withColumn("_v", value)
    w = (Window.partitionBy(*by, "_bucket").orderBy(pos_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_local", agg("_v").over(w))
    totals = b.groupBy(*by, "_bucket").agg(agg("_v").alias("_t"))
    prev = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", agg("_t").over(prev)).drop("_t")
    carry = carry.select(*[F.col(c).alias("_c_" + c) for c in [*by, "_bucket"]], "_carry")
    cond = (b["_bucket"] == carry["_c__bucket"]) & _null_safe_on(b, carry, by, "_c_")
    j = b.join(carry, cond)
    if how == "sum":
        res = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        res = F.greatest(F.col("_carry"), F.col("_local"))
    return (j.withColumn(out_col, res)
            .drop("_bucket", "_v", "_local", "_carry", *["_c_" + c for c in [*by, "_bucket"]]))


def previous_row(df: DataFrame, by: Sequence[str], pos_col: str, cols: Sequence[str],
                 prefix: str = "prev_", bucket_rows: int = 1 << 20) -> DataFrame:
    """Attach the given columns of the previous row (pos - 1) in the group.

    Positions must be gapless, as from ordered_positions. The window runs per
    (group, bucket of bucket_rows positions), so a hot group is spread over
    tasks; only the last row of each bucket is joined to the bucket after it.
    """
    b = df.withColumn("_bucket", F.floor((F.col(pos_col) - 1) / F.lit(bucket_rows)))
    last = b.filter(F.col(pos_col) % bucket_rows == 0).select(
        *[F.col(c).alias("_l_" + c) for c in by], (F.col("_bucket") + 1).alias("_l__bucket"),
        F.struct(*cols).alias("_carried"))
    w = Window.partitionBy(*by, "_bucket").orderBy(pos_col)
    b = b.withColumn("_before", F.lag(F.struct(*cols)).over(w))
    cond = (b["_bucket"] == last["_l__bucket"]) & _null_safe_on(b, last, by, "_l_")
    before = F.coalesce("_before", "_carried")
    return b.join(last, cond, "left").select(*df.columns, *[before[c].alias(prefix + c) for c in cols])
