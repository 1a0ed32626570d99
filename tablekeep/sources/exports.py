"""Parquet exports: projected, sharded by id range, partitioned by group,
and the inventory of what an export folder holds.

Writes only add files. A job that may be retried passes an ``attempt`` id:
its files land under ``attempt=<id>`` inside each shard or batch folder,
and readers keep only attempts the job has committed, so a
failed attempt is ignored instead of deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.sources.tables import VersionedTable


def parquet_export(df: DataFrame, cols: Sequence[str], path: str,
                   compression: str = "snappy") -> None:
    """Write only the chosen columns as compressed Parquet."""
    df.select(*cols).write.mode("errorifexists").option("compression", compression).parquet(path)


def shard_of(row_id, rows: int):
    """(row_id - 1) div rows + 1."""
    return (F.floor((row_id - 1) / F.lit(rows)) + 1).cast("bigint")


def _with_attempt(df: DataFrame, by: Sequence[str], attempt: str | None):
    if attempt is None:
        return df, list(by)
    return df.withColumn("attempt", F.lit(attempt)), [*by, "attempt"]


def export_sharded(df: DataFrame, shard_col: str, path: str, attempt: str | None = None,
                   compression: str = "snappy") -> None:
    """One folder per shard. Rows are clustered by shard before the write so
    each task writes whole shards and a shard is not split into many files."""
    staged, parts = _with_attempt(df.repartition(shard_col), [shard_col], attempt)
    (staged.write.mode("append").option("compression", compression)
     .partitionBy(*parts).parquet(path))


def folder_name(value: Column) -> Column:
    """A name for a value's folder: readable, and different for every value,
    whatever its characters, case or length. Null has a folder of its own."""
    readable = F.substring(F.regexp_replace(value, "[^A-Za-z0-9_-]", "_"), 1, 40)
    return F.coalesce(F.concat(readable, F.lit("-"), F.md5(value)), F.lit("null"))


def export_partitioned(df: DataFrame, by: str, path: str, max_rows_per_file: int) -> DataFrame:
    """One folder per value of ``by``, no file over max_rows_per_file rows; read back.

    The column itself stays in the files, so every value comes back as it was.
    An export to the same path replaces the one before, once it is complete.
    For columns with few values: every task writes a file for each value it
    holds, so a hot value is written in parallel, and the cap bounds each file."""
    folder = f"{by}_folder"
    staged = df.withColumn(folder, folder_name(F.col(by).cast("string")))
    table = VersionedTable(df.sparkSession, path, staged.schema, options={"maxRecordsPerFile": str(max_rows_per_file)})
    table.replace(staged, partition_by=[folder])
    return table.read().select(*df.columns)


def export_inventory(spark: SparkSession, path: str, by: str, batch_col: str | None = None,
                     schema=None) -> DataFrame:
    """Per partition of an export folder: files, rows, and the next batch
    number (greatest batch + 1, or files + 1 without a batch column). Reads
    only Parquet metadata columns and the partition values."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path).select(by, F.col("_metadata.file_path").alias("_file"),
                                     *([batch_col] if batch_col else []))
    agg = [F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")]
    if batch_col:
        agg.append(F.max(batch_col).alias("last_batch"))
    out = df.groupBy(by).agg(*agg)
    last = F.col("last_batch") if batch_col else F.col("files")
    return out.withColumn("next_batch", (last + 1).cast("bigint"))
