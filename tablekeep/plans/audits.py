"""Audits over the staged tables: what validation sent to quarantine, how
listed files changed between listings, and what each listed file loaded.

Every function takes (spark, root), reads the tables under ``root`` and
returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.text import WHITE_SPACE, is_blank
from tablekeep.functions.times import parse_utc_text
from tablekeep.operators.numbering import ordered_positions, previous_row
from tablekeep.operators.rules import reject_reason
from tablekeep.plans.common import PARSED_TIME_SQL, checkpoints, intake, source_files
from tablekeep.plans.exports import time_reason
from tablekeep.sources.tables import read_table


# --- quarantine -----------------------------------------------------------

def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows sent to quarantine, per check, source and reason.

    Two checks feed the quarantine: the load-time parse of intake rows
    (source: the file_id) and the validation of checkpoint writes (source:
    the partition_key). Each side is one aggregation with map-side
    combining, so a file holding most rows is summed on every task first.
    """
    from tablekeep.plans.ledger import checkpoint_rules
    times = (intake(spark, root).select("file_id", time_reason().alias("reason"))
             .filter(F.col("reason").isNotNull())
             .groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("load_time").alias("check"),
                     F.col("file_id").cast("string").alias("source"), "reason", "rows"))
    ck = (checkpoints(spark, root)
          .select("partition_key", reject_reason(checkpoint_rules()).alias("reason"))
          .filter(F.col("reason").isNotNull())
          .groupBy("partition_key", "reason").agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("checkpoint").alias("check"), F.col("partition_key").alias("source"),
                  "reason", "rows"))
    return times.unionByName(ck).withColumn("rows", F.col("rows").cast("bigint"))


QUARANTINE_REPORT_SQL = f"""WITH t AS (
  SELECT file_id, CASE WHEN loaded_at IS NULL OR trim(loaded_at, '{WHITE_SPACE}') = '' THEN 'missing'
    WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'unparsable' END AS reason FROM intake_rows
), c AS (
  SELECT partition_key, CASE
    WHEN status IS NULL OR status NOT IN ('init', 'processing', 'completed') THEN 'bad_status'
    WHEN updated_at IS NULL THEN 'no_time'
    WHEN last_batch < 0 OR rows_seen < 0 OR rows_written < 0 OR rows_rejected < 0 THEN 'negative'
    WHEN rows_written + rows_rejected <> rows_seen THEN 'unbalanced' END AS reason FROM checkpoints
)
SELECT 'load_time' AS "check", CAST(file_id AS VARCHAR) AS source, reason, count(*)::BIGINT AS rows
FROM t WHERE reason IS NOT NULL GROUP BY file_id, reason
UNION ALL
SELECT 'checkpoint', partition_key, reason, count(*)::BIGINT FROM c WHERE reason IS NOT NULL
GROUP BY partition_key, reason"""


# --- listing changes ----------------------------------------------------------

def listing_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive listings of the same path whose size or modification
    time changed (nulls compare as values).

    Listings of a path are ordered by listed_at, then file_id. Positions
    come from a range-partitioned sort and the previous listing from a
    window over buckets of positions, so a path listed very often is still
    spread over many tasks.
    """
    sf = (source_files(spark, root).filter(F.col("path").isNotNull())
          .select("path", "file_id", "listed_at", "size_bytes", "modified_at"))
    pos = ordered_positions(sf, ["path"], [F.col("listed_at"), F.col("file_id")])
    j = previous_row(pos, ["path"], "pos", ["file_id", "size_bytes", "modified_at"])
    size_changed = ~F.col("size_bytes").eqNullSafe(F.col("prev_size_bytes"))
    time_changed = ~F.col("modified_at").eqNullSafe(F.col("prev_modified_at"))
    change = (F.when(size_changed & time_changed, "both").when(size_changed, "size")
              .when(time_changed, "modified"))
    return (j.filter(F.col("prev_file_id").isNotNull())
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .select("path", "prev_file_id", "file_id", "listed_at", "prev_size_bytes", "size_bytes",
                    "prev_modified_at", "modified_at", "change"))


LISTING_CHANGE_LOG_SQL = """WITH o AS (
  SELECT path, file_id, listed_at, size_bytes, modified_at,
    lag(file_id) OVER w AS prev_file_id, lag(size_bytes) OVER w AS prev_size_bytes,
    lag(modified_at) OVER w AS prev_modified_at
  FROM source_files WHERE path IS NOT NULL WINDOW w AS (PARTITION BY path ORDER BY listed_at, file_id)
), c AS (
  SELECT *, size_bytes IS DISTINCT FROM prev_size_bytes AS sc,
    modified_at IS DISTINCT FROM prev_modified_at AS tc FROM o WHERE prev_file_id IS NOT NULL
)
SELECT path, prev_file_id, file_id, listed_at, prev_size_bytes, size_bytes, prev_modified_at, modified_at,
  CASE WHEN sc AND tc THEN 'both' WHEN sc THEN 'size' ELSE 'modified' END AS change
FROM c WHERE sc OR tc"""


# --- per-file load summary ------------------------------------------------------

def file_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file, listed or loaded: its path, whether it is listed, rows
    loaded, distinct lines, first and last parsed load time, and rows whose
    load time is missing or unparsable. A listed file with no rows has
    zeros; rows of an unlisted file_id appear with a null path.

    Lines are counted in two aggregation levels, per (file, line) and then
    per file, so a file holding most rows is spread over all tasks; only
    one row per file meets the listing.
    """
    ts = parse_utc_text("loaded_at")
    per_line = (intake(spark, root).select("file_id", "line_no", ts.alias("ts"))
                .groupBy("file_id", "line_no")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"),
                     F.max("ts").alias("_last"), F.count_if(F.col("ts").isNull()).alias("_bad")))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.min("_first").alias("first_loaded"), F.max("_last").alias("last_loaded"),
        F.sum("_bad").alias("bad_times"))
    listed = source_files(spark, root).select("file_id", "path", F.lit(True).alias("_listed"))
    j = listed.join(per_file, "file_id", "full_outer")
    return j.select("file_id", "path", F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["rows", "lines"]],
                    "first_loaded", "last_loaded",
                    F.coalesce(F.col("bad_times"), F.lit(0)).cast("bigint").alias("bad_times"))


FILE_LOAD_SUMMARY_SQL = f"""WITH p AS (SELECT file_id, line_no, {PARSED_TIME_SQL} AS ts FROM intake_rows),
f AS (SELECT file_id, count(*) AS rows,
  count(DISTINCT line_no) + max(CASE WHEN line_no IS NULL THEN 1 ELSE 0 END) AS lines,
  min(ts) AS first_loaded, max(ts) AS last_loaded, count(*) FILTER (WHERE ts IS NULL) AS bad_times
  FROM p GROUP BY file_id)
SELECT coalesce(s.file_id, f.file_id) AS file_id, s.path, s.file_id IS NOT NULL AS listed,
  coalesce(f.rows, 0)::BIGINT AS rows, coalesce(f.lines, 0)::BIGINT AS lines,
  f.first_loaded, f.last_loaded, coalesce(f.bad_times, 0)::BIGINT AS bad_times
FROM source_files s FULL OUTER JOIN f ON s.file_id = f.file_id"""


# Which column of a table must name a row of which other table.
REFERENCES = {
    "lineitem": {"l_orderkey": "orders.o_orderkey", "l_partkey": "part.p_partkey", "l_suppkey": "supplier.s_suppkey"},
    "orders": {"o_custkey": "customer.c_custkey"},
    "customer": {"c_nationkey": "nation.n_nationkey"},
    "supplier": {"s_nationkey": "nation.n_nationkey"},
    "nation": {"n_regionkey": "region.r_regionkey"},
    "intake_rows": {"file_id": "source_files.file_id"},
    "checkpoints": {"partition_key": "workspaces.group_code"},
    "export_batches": {"partition_key": "workspaces.group_code"},
}

def reference_integrity_audit(spark: SparkSession, root: str, references: dict[str, dict[str, str]] = REFERENCES) -> DataFrame:
    """Per reference between tables: rows, rows without a value, and rows and
    different values whose target is missing.

    All references are checked in one aggregation: referring and target values
    meet under the reference's name, and equal ones are counted before the
    shuffle. Each referring table is read once."""
    def tagged(table: str, columns: dict[str, str], uses: int) -> DataFrame:
        """Rows (reference, value, uses, found) from columns that belong to references."""
        pairs = [F.struct(F.lit(name).alias("reference"), F.col(column).cast("string").alias("value")) for name, column in columns.items()]
        return read_table(spark, root, table).select(F.inline(F.array(*pairs))).select(
            "reference", "value", F.lit(uses).cast("long").alias("uses"), F.lit(not uses).alias("found"))
    names = {f"{table}.{column}": target for table, columns in references.items() for column, target in columns.items()}
    parts = [tagged(table, {f"{table}.{column}": column for column in columns}, 1) for table, columns in references.items()]
    for target in sorted(set(names.values())):
        table, column = target.split(".")
        parts.append(tagged(table, {name: column for name, to in names.items() if to == target}, 0).filter("value is not null"))
    values = reduce(DataFrame.union, parts).groupBy("reference", "value").agg(F.sum("uses").alias("uses"), F.max("found").alias("found"))
    missing = F.col("value").isNotNull() & ~F.col("found")
    counts = values.groupBy("reference").agg(
        F.sum("uses").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("uses"))).alias("null_rows"),
        F.sum(F.when(missing, F.col("uses"))).alias("orphan_rows"), F.count_if(missing).alias("orphan_values"))
    return spark.createDataFrame([(name,) for name in names], "reference string").join(counts, "reference", "left").fillna(0)


REFERENCE_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS reference, count(*) AS rows, count(*) - count({column}) AS null_rows,
  count({column}) FILTER ({column} NOT IN (SELECT {target.split(".")[1]} FROM {target.split(".")[0]} WHERE {target.split(".")[1]} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {target.split(".")[1]} FROM {target.split(".")[0]} WHERE {target.split(".")[1]} IS NOT NULL)) AS orphan_values
FROM {table}""" for table, columns in REFERENCES.items() for column, target in columns.items())


# --- profile ---------------------------------------------------------------

PROFILED = ("customer", "supplier", "part", "orders", "lineitem", "events", "documents", "pages", "conversations", "intake_rows")


def _comparable(column: str, kind: str) -> Column:
    """A value as bytes that are equal exactly when the values are. Texts of 32
    bytes and more are known by their SHA-256, so that no long text is shuffled."""
    c = F.col(f"`{column}`")
    if kind in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # there are two zeros
    text = c.cast("string")
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blank texts, different values, and
    rows with the most frequent value. Only counts are returned.

    All columns of a table are counted in one pass: each row becomes one small
    row per column, and equal values are added up before the shuffle, so a value
    that fills most of a column costs little. Columns must not be nested."""
    def values(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(
            F.lit(column).alias("column_name"), _comparable(column, kind).alias("value"),
            (F.col(f"`{column}`").isNotNull() & is_blank(f"`{column}`") if kind == "string" else F.lit(False)).alias("blank"))
            for column, kind in df.dtypes]))).groupBy("column_name", "value", "blank").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))
    filled = F.col("value").isNotNull()
    counts = reduce(DataFrame.union, [values(*table) for table in tables.items()]).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~filled, F.col("n"))).alias("nulls"), F.sum(F.when(F.col("blank"), F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"), F.max(F.when(filled, F.col("n"))).alias("top_rows"))
    every = [(name, column) for name, df in tables.items() for column in df.columns]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(every, "table_name string, column_name string").join(counts, ["table_name", "column_name"], "left").fillna(0)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, blanks, different values and skew of every column of the main tables."""
    return profile_columns({name: read_table(spark, root, name) for name in PROFILED})
