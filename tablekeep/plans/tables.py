"""Jobs that replace a table with a result derived from itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablekeep.functions.text import clean_value
from tablekeep.operators.keys import with_key
from tablekeep.session import run_folder
from tablekeep.sources.tables import TableSet, VersionedTable, delete_range, read_table

DEDUP_SCHEMA = StructType([StructField("entry", StringType()), StructField("display_name", StringType())])


def dedup_entries_of(df: DataFrame) -> DataFrame:
    """One row per distinct valid key: entry (the key) and the smallest
    non-blank trimmed display_name. Works on staged rows and on its own
    output alike, so replacing twice gives the same table."""
    keyed = with_key(df).filter(F.col("_valid"))
    return keyed.groupBy(F.col("_key").alias("entry")).agg(
        F.min(clean_value("display_name")).alias("display_name"))


def replace_with_dedup(table: VersionedTable) -> int:
    """Replace the table with its deduplicated version. The new version is
    written in full to its own folder before it becomes current; the files
    being read are never overwritten and the old version stays readable."""
    return table.replace(dedup_entries_of(table.read()), schema=DEDUP_SCHEMA)


def replace_without_range(table: VersionedTable, col: str, lo, hi) -> int:
    """Remove an inclusive range from the table by replacing it with the
    remaining rows (null values stay)."""
    return table.replace(delete_range(table.read(), col, lo, hi), schema=table.schema_of())


def without_expired(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, before: str) -> dict[str, DataFrame]:
    """The three tables without orders dated before a time, their lines, and
    the customers who had such orders only. Orders without a date stay, as do
    lines of unknown orders and customers who never ordered."""
    expired = F.coalesce(F.col("o_orderdate") < F.lit(before).cast("timestamp_ntz"), F.lit(False))
    old = orders.filter(expired).select(F.col("o_orderkey").alias("l_orderkey"))
    gone = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.min(expired).alias("all_expired")).filter("all_expired")
    return {"orders": orders.filter(~expired), "lineitem": lineitem.join(old, "l_orderkey", "left_anti").select(*lineitem.columns),
            "customer": customer.join(gone, "c_custkey", "left_anti").select(*customer.columns)}


def retention_purge(spark: SparkSession, root: str, before: str = "2000-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Rows before and after, and rows removed, per table. The purged tables
    are written under `out` and become current there together; the tables
    they are made from stay as they are."""
    given = {name: read_table(spark, root, name) for name in ("orders", "lineitem", "customer")}
    purged = TableSet(spark, out or run_folder(spark, "retention_purge"))
    purged.replace(without_expired(**given, before=before))
    rows = [(name, df.count(), purged.read(name).count()) for name, df in given.items()]
    return spark.createDataFrame([(name, n, n - left, left) for name, n, left in rows],
                                 "table_name string, rows_before long, rows_removed long, rows_after long")


RETENTION_PURGE_SQL = """WITH o AS (SELECT *, coalesce(o_orderdate < TIMESTAMP '2000-01-01', false) AS expired FROM orders),
counts AS (
  SELECT 'orders' AS table_name, count(*) AS n, count(*) FILTER (expired) AS removed FROM o
  UNION ALL SELECT 'lineitem', count(*), count(*) FILTER (l_orderkey IN (SELECT o_orderkey FROM o WHERE expired)) FROM lineitem
  UNION ALL SELECT 'customer', count(*), count(*) FILTER (c_custkey IN (SELECT o_custkey FROM o WHERE expired AND o_custkey IS NOT NULL)
    AND c_custkey NOT IN (SELECT o_custkey FROM o WHERE NOT expired AND o_custkey IS NOT NULL)) FROM customer)
SELECT table_name, n AS rows_before, removed AS rows_removed, n - removed AS rows_after FROM counts"""
