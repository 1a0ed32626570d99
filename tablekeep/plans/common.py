"""Shared pieces of the jobs: table readers and SQL fragments that state the
entry key model for DuckDB checks of the same queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeep.functions.text import WHITE_SPACE
from tablekeep.sources.tables import read_table


def intake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_rows")


def source_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_files")


def checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkpoints")


def export_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_batches")


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def workspaces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workspaces")


def file_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_requests")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def conversations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "conversations")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages")


# Entry key model in DuckDB SQL: intake rows with key, valid, grp, handle.
KEYED_INTAKE_SQL = f"""
keyed AS (
  SELECT *, lower(trim(entry, '{WHITE_SPACE}')) AS key FROM intake_rows
), modeled AS (
  SELECT *,
    coalesce(length(key) BETWEEN 1 AND 254, false) AS valid,
    CASE WHEN coalesce(length(key) BETWEEN 1 AND 254, false) AND strpos(key, ':') > 0
         THEN substring(key, strpos(key, ':') + 1) END AS grp,
    CASE WHEN strpos(key, ':') > 0 THEN substring(key, 1, strpos(key, ':') - 1)
         ELSE key END AS handle
  FROM keyed
)"""

# Latest checkpoint per partition in DuckDB SQL.
LATEST_CHECKPOINT_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_key ORDER BY
      updated_at DESC NULLS LAST, last_batch DESC, rows_seen DESC,
      coalesce(status = 'completed', false) DESC, run_id DESC) AS rn
    FROM checkpoints) WHERE rn = 1
)"""

# Load-time parsing in DuckDB SQL, as a column expression over loaded_at.
PARSED_TIME_SQL = r"""CASE
  WHEN regexp_full_match(loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00')
  THEN try_strptime(substring(loaded_at, 1, 10) || ' ' || substring(loaded_at, 12, 8) || '.' ||
       rpad(coalesce(nullif(regexp_extract(loaded_at, '\.([0-9]{1,6})\+', 1), ''), ''), 6, '0'),
       '%Y-%m-%d %H:%M:%S.%f')
  WHEN regexp_full_match(loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(loaded_at, '%Y-%m-%d %H:%M:%S')
END"""
