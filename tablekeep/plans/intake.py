"""Jobs over the staged intake rows: keys, cleanup, filters, validation,
grouping and deduplication.

Every function takes (spark, root), reads the tables under ``root`` and
returns a DataFrame; parameters have the defaults the jobs run with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.text import (WHITE_SPACE, blank_to_null, fill_blank, format_check,
                                      normalize_text, split_once)
from tablekeep.functions.times import parse_utc_text
from tablekeep.operators import profile
from tablekeep.operators.dedup import dedup_by_key, dedup_report
from tablekeep.operators.keys import (MAX_KEY_LEN, entry_key, group_nonempty, group_present,
                                      handle_starts_with, is_survivor, with_key)
from tablekeep.operators.profile import distinct_keys, group_counts, stamp_batch
from tablekeep.operators.rules import (INTAKE_RULES, exclude_values, filter_key, filter_range,
                                       intake_rules, reject_reason, require_text, rule_funnel,
                                       with_rule_fields)
from tablekeep.plans.common import KEYED_INTAKE_SQL, PARSED_TIME_SQL, intake, source_files

INTAKE_COLUMNS = ["file_id", "line_no", "origin", "entry", "display_name", "notes", "loaded_at"]


# --- keys and cleanup -----------------------------------------------------

def entry_key_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each row with its normalized entry key (trimmed, lower-cased)."""
    return intake(spark, root).select("file_id", "line_no", entry_key("entry").alias("key"))


ENTRY_KEY_NORMALIZATION_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT file_id, line_no, key FROM keyed"""


def entry_length_filter(spark: SparkSession, root: str, max_len: int = MAX_KEY_LEN) -> DataFrame:
    """Rows whose trimmed entry has 1 to max_len characters."""
    return require_text(intake(spark, root), "entry", max_len)


ENTRY_LENGTH_FILTER_SQL = f"""SELECT * FROM intake_rows
WHERE entry IS NOT NULL AND length(trim(entry, '{WHITE_SPACE}')) BETWEEN 1 AND 254"""


def blank_name_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Blank display names become null; others stay as stored."""
    return intake(spark, root).select("file_id", "line_no",
                                      blank_to_null("display_name").alias("display_name"))


BLANK_NAME_TO_NULL_SQL = f"""SELECT file_id, line_no,
  CASE WHEN trim(display_name, '{WHITE_SPACE}') <> '' THEN display_name END AS display_name FROM intake_rows"""


def name_fallback_fill(spark: SparkSession, root: str, fallback: str = "unknown") -> DataFrame:
    """Missing or empty display names replaced by a fallback."""
    return intake(spark, root).select("file_id", "line_no",
                                      fill_blank("display_name", fallback).alias("display_name"))


NAME_FALLBACK_FILL_SQL = """SELECT file_id, line_no, coalesce(nullif(display_name, ''), 'unknown')
  AS display_name FROM intake_rows"""


def display_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Display names in NFKC, single-spaced, trimmed and case-folded."""
    return intake(spark, root).select("file_id", "line_no", "display_name",
                                      normalize_text("display_name").alias("normalized"))


def entry_split_once(spark: SparkSession, root: str, sep: str = ":") -> DataFrame:
    """Entry split at its first separator into head and tail."""
    head, tail = split_once("entry", sep)
    return intake(spark, root).select("file_id", "line_no", "entry",
                                      head.alias("head"), tail.alias("tail"))


ENTRY_SPLIT_ONCE_SQL = """SELECT file_id, line_no, entry,
  CASE WHEN strpos(entry, ':') > 0 THEN substring(entry, 1, strpos(entry, ':') - 1) ELSE entry END AS head,
  CASE WHEN strpos(entry, ':') > 0 THEN substring(entry, strpos(entry, ':') + 1) END AS tail
FROM intake_rows"""

# Default entry format: letters, digits, ':', letters.
ENTRY_FORMAT = "[A-Za-z]+[0-9]+:[A-Za-z]+"


def entry_format_check(spark: SparkSession, root: str, pattern: str = ENTRY_FORMAT) -> DataFrame:
    """Whether the trimmed entry wholly matches a format pattern."""
    return intake(spark, root).select("file_id", "line_no", "entry",
                                      format_check("entry", pattern).alias("ok"))


ENTRY_FORMAT_CHECK_SQL = f"""SELECT file_id, line_no, entry,
  coalesce(regexp_full_match(trim(entry, '{WHITE_SPACE}'), '[A-Za-z]+[0-9]+:[A-Za-z]+'), false) AS ok
FROM intake_rows"""


# --- filters ----------------------------------------------------------------

def group_exclusion_filter(spark: SparkSession, root: str,
                           excluded: Sequence[str] = ("quarry", "lantern")) -> DataFrame:
    """Rows with a group outside the excluded list."""
    df = with_key(intake(spark, root))
    return exclude_values(df, "_group", [v.lower() for v in excluded]).select(*INTAKE_COLUMNS)


GROUP_EXCLUSION_FILTER_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT file_id, line_no, origin, entry, display_name, notes, loaded_at FROM modeled
WHERE grp IS NOT NULL AND grp NOT IN ('quarry', 'lantern')"""


def handle_prefix_exclusion(spark: SparkSession, root: str,
                            prefixes: Sequence[str] = ("ta", "vo")) -> DataFrame:
    """Rows with a valid key whose handle starts with none of the prefixes."""
    df = with_key(intake(spark, root))
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | handle_starts_with(p.lower())
    return df.filter(F.col("_valid") & ~hit).select(*INTAKE_COLUMNS)


HANDLE_PREFIX_EXCLUSION_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT file_id, line_no, origin, entry, display_name, notes, loaded_at FROM modeled
WHERE valid AND NOT starts_with(handle, 'ta') AND NOT starts_with(handle, 'vo')"""


def group_key_filter(spark: SparkSession, root: str, value: str = "harbor") -> DataFrame:
    """Rows whose derived group equals a value."""
    return filter_key(with_key(intake(spark, root)), F.col("_group"), value.lower()).select(*INTAKE_COLUMNS)


GROUP_KEY_FILTER_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT file_id, line_no, origin, entry, display_name, notes, loaded_at FROM modeled
WHERE grp = 'harbor'"""


def default_id_range(files: DataFrame) -> tuple[int, int]:
    """The 11th and 20th smallest file_id, or the largest when fewer (a
    bounded top-20, not a collect of the listing)."""
    ids = [r[0] for r in files.select("file_id").where(F.col("file_id").isNotNull())
           .orderBy("file_id").limit(20).collect()]
    if not ids:
        return 0, -1
    lo = ids[10] if len(ids) > 10 else ids[-1]
    hi = ids[19] if len(ids) > 19 else ids[-1]
    return lo, hi


def file_id_range_filter(spark: SparkSession, root: str, lo: int | None = None,
                         hi: int | None = None) -> DataFrame:
    """Rows whose file_id lies in [lo, hi]; the range filter reaches the scan."""
    if lo is None or hi is None:
        dlo, dhi = default_id_range(source_files(spark, root))
        lo = dlo if lo is None else lo
        hi = dhi if hi is None else hi
    return filter_range(intake(spark, root), "file_id", lo, hi)


FILE_ID_RANGE_FILTER_SQL = """WITH ids AS (
  SELECT file_id, row_number() OVER (ORDER BY file_id) AS rn, count(*) OVER () AS n FROM source_files
), bounds AS (
  SELECT (SELECT file_id FROM ids WHERE rn = least(11, n)) AS lo,
         (SELECT file_id FROM ids WHERE rn = least(20, n)) AS hi
)
SELECT i.* FROM intake_rows i, bounds b WHERE i.file_id BETWEEN b.lo AND b.hi"""


# --- validation -------------------------------------------------------------

def intake_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Each row with the first validation rule it fails, or null."""
    return with_rule_fields(intake(spark, root)).select(
        "file_id", "line_no", reject_reason(intake_rules()).alias("reason"))


INTAKE_REASON_SQL = f"""
reasoned AS (
  SELECT *, CASE
    WHEN entry IS NULL OR trim(entry, '{{ws}}') = '' THEN 'missing_entry'
    WHEN length(trim(entry, '{{ws}}')) > 254 THEN 'too_long'
    WHEN strpos(key, ':') = 0 OR handle = '' OR substring(key, strpos(key, ':') + 1) = '' THEN 'no_separator'
    WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'bad_time'
  END AS reason FROM modeled
)"""


def _reason_sql() -> str:
    return INTAKE_REASON_SQL.replace("{ws}", WHITE_SPACE)


INTAKE_REJECT_REASONS_SQL = f"""WITH {KEYED_INTAKE_SQL}, {_reason_sql()}
SELECT file_id, line_no, reason FROM reasoned"""


def intake_rule_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows seen, passed and rejected per rule, zeros included."""
    return rule_funnel(with_rule_fields(intake(spark, root)), intake_rules())


INTAKE_RULE_FUNNEL_SQL = f"""WITH {KEYED_INTAKE_SQL}, {_reason_sql()},
outcomes AS (SELECT * FROM (VALUES ('seen'), ('passed'), ('missing_entry'), ('too_long'),
  ('no_separator'), ('bad_time')) t(outcome))
SELECT o.outcome, CAST(CASE WHEN o.outcome = 'seen' THEN (SELECT count(*) FROM reasoned)
  WHEN o.outcome = 'passed' THEN (SELECT count(*) FROM reasoned WHERE reason IS NULL)
  ELSE (SELECT count(*) FROM reasoned r WHERE r.reason = o.outcome) END AS BIGINT) AS rows
FROM outcomes o"""


def per_file_rule_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows seen, passed, and failed per rule. A hot file is
    combined map-side, so it costs no more than any other."""
    out = rule_funnel(with_rule_fields(intake(spark, root)), intake_rules(), by=["file_id"])
    return out.select("file_id", *[F.col(c).cast("bigint") for c in ["seen", "passed", *INTAKE_RULES]])


PER_FILE_RULE_FUNNEL_SQL = f"""WITH {KEYED_INTAKE_SQL}, {_reason_sql()}
SELECT file_id, count(*)::BIGINT AS seen, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS passed,
  count(*) FILTER (WHERE reason = 'missing_entry')::BIGINT AS missing_entry,
  count(*) FILTER (WHERE reason = 'too_long')::BIGINT AS too_long,
  count(*) FILTER (WHERE reason = 'no_separator')::BIGINT AS no_separator,
  count(*) FILTER (WHERE reason = 'bad_time')::BIGINT AS bad_time
FROM reasoned GROUP BY file_id"""


# --- groups -----------------------------------------------------------------

def rows_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Rows per derived group, the null group included."""
    return group_counts(with_key(intake(spark, root)), F.col("_group"))


ROWS_PER_GROUP_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT grp AS group_code, count(*)::BIGINT AS rows FROM modeled GROUP BY grp"""


def _grouped(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a valid key and a non-empty group."""
    df = with_key(intake(spark, root))
    return df.filter(group_nonempty())


def distinct_groups_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty groups in code-point order."""
    return distinct_keys(_grouped(spark, root).withColumnRenamed("_group", "group_code"), ["group_code"])


DISTINCT_GROUPS_SORTED_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT DISTINCT grp AS group_code FROM modeled WHERE grp <> '' ORDER BY group_code"""


def largest_groups(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k groups with most rows, by falling size, ties by name."""
    df = with_key(intake(spark, root)).filter(group_present())
    return profile.largest_groups(df, F.col("_group"), k)


LARGEST_GROUPS_SQL = f"""WITH {KEYED_INTAKE_SQL},
counts AS (SELECT grp AS group_code, count(*)::BIGINT AS rows FROM modeled
           WHERE grp IS NOT NULL GROUP BY grp)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, group_code) AS INTEGER) AS rank, group_code, rows
FROM counts ORDER BY rows DESC, group_code LIMIT 10"""


def unknown_group_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups that no workspace declares, with rows and distinct keys.

    Intake rows are reduced to per-group counts first; only that small
    result meets the workspace list, in an anti join.
    """
    from tablekeep.plans.common import workspaces
    per_key = (_grouped(spark, root).groupBy(F.col("_group").alias("group_code"), "_key")
               .agg(F.count(F.lit(1)).alias("_n")))
    per_group = per_key.groupBy("group_code").agg(F.sum("_n").cast("bigint").alias("rows"),
                                                  F.count(F.lit(1)).alias("entries"))
    declared = workspaces(spark, root).select(F.lower("group_code").alias("group_code"))
    return per_group.join(declared, "group_code", "left_anti")


UNKNOWN_GROUP_REPORT_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT grp AS group_code, count(*)::BIGINT AS rows, count(DISTINCT key)::BIGINT AS entries
FROM modeled WHERE grp <> '' AND grp NOT IN (SELECT lower(group_code) FROM workspaces)
GROUP BY grp"""


def dedup_report_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per group: valid rows, distinct keys, and rows removed."""
    df = with_key(intake(spark, root)).filter(F.col("_valid"))
    out = dedup_report(df.withColumnRenamed("_group", "group_code"), "_key", "group_code")
    return out.select("group_code", "rows_before", "rows_after", "rows_removed")


DEDUP_REPORT_BY_GROUP_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT grp AS group_code, count(*)::BIGINT AS rows_before, count(DISTINCT key)::BIGINT AS rows_after,
  (count(*) - count(DISTINCT key))::BIGINT AS rows_removed
FROM modeled WHERE valid GROUP BY grp"""


def entry_dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid key with its smallest non-blank trimmed display name."""
    df = with_key(intake(spark, root)).filter(F.col("_valid"))
    return dedup_by_key(df.select(F.col("_key").alias("entry"), "display_name"),
                        ["entry"], ["display_name"])


def entry_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Per valid key: rows, distinct files, and its first sighting, the row
    with the earliest parsed load time (rows without one last), then the
    smallest file_id and line_no.

    One aggregation with map-side combining: the first sighting is a
    min_by over an ordering struct, and the distinct file count is planned
    on (key, file) first, so a key spread over many files is not counted in
    one task.
    """
    ts = parse_utc_text("loaded_at")
    df = with_key(intake(spark, root)).filter(F.col("_valid")).select(
        F.col("_key").alias("entry"), "file_id", "line_no", ts.alias("ts"))
    first = F.min_by(F.struct("file_id", "line_no", "ts"),
                     F.struct(F.col("ts").isNull(), F.col("ts"), F.col("file_id"), F.col("line_no")))
    out = df.groupBy("entry").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("file_id").alias("files"), first.alias("_f"))
    return out.select("entry", "rows", "files", F.col("_f.file_id").alias("first_file_id"),
                      F.col("_f.line_no").alias("first_line_no"), F.col("_f.ts").alias("first_loaded"))


ENTRY_PROVENANCE_SQL = f"""WITH {KEYED_INTAKE_SQL},
p AS (SELECT key, file_id, line_no, {PARSED_TIME_SQL} AS ts FROM modeled WHERE valid),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts NULLS LAST, file_id, line_no) AS rn
  FROM p) WHERE rn = 1),
c AS (SELECT key, count(*)::BIGINT AS rows, count(DISTINCT file_id)::BIGINT AS files FROM p GROUP BY key)
SELECT c.key AS entry, c.rows, c.files, f.file_id AS first_file_id, f.line_no AS first_line_no,
  f.ts AS first_loaded FROM c JOIN f ON f.key = c.key"""


def _min_clean_name_sql() -> str:
    return f"min(nullif(trim(display_name, '{WHITE_SPACE}'), ''))"


ENTRY_DEDUP_BY_KEY_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT key AS entry, {_min_clean_name_sql()} AS display_name FROM modeled WHERE valid GROUP BY key"""


def group_batch_plan(spark: SparkSession, root: str, batch_rows: int = 1_000_000) -> DataFrame:
    """Per group: surviving distinct keys, batches needed, rows in the last."""
    df = with_key(intake(spark, root))
    survivors = df.filter(is_survivor(df)).select(F.col("_group").alias("group_code"), "_key")
    n = survivors.distinct().groupBy("group_code").agg(F.count(F.lit(1)).alias("entries"))
    batches = F.ceil(F.col("entries") / F.lit(batch_rows)).cast("bigint")
    return (n.withColumn("batches", batches)
            .withColumn("last_batch_rows",
                        F.col("entries") - (F.col("batches") - 1) * F.lit(batch_rows)))


GROUP_BATCH_PLAN_SQL = f"""WITH {KEYED_INTAKE_SQL},
n AS (SELECT grp AS group_code, count(DISTINCT key)::BIGINT AS entries FROM modeled
      WHERE grp <> '' AND handle <> '' GROUP BY grp)
SELECT group_code, entries, CAST(ceil(entries / 1000000.0) AS BIGINT) AS batches,
  (entries - (CAST(ceil(entries / 1000000.0) AS BIGINT) - 1) * 1000000)::BIGINT AS last_batch_rows FROM n"""


def approx_distinct_entries_per_group(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per group (HyperLogLog++, relative error rsd)."""
    return (_grouped(spark, root).groupBy(F.col("_group").alias("group_code"))
            .agg(F.approx_count_distinct("_key", rsd).cast("bigint").alias("entries")))


def batch_stamping(spark: SparkSession, root: str, origin_label: str = "intake",
                   run_ts: str = "2026-07-01 00:00:00", batch_rows: int = 100_000) -> DataFrame:
    """Rows stamped with an origin label, the run time in UTC and a zero-padded batch label."""
    stamped = stamp_batch(intake(spark, root), origin_label, run_ts, "line_no", batch_rows)
    return stamped.select("file_id", "line_no", "origin_label", "run_time", "batch_label")


BATCH_STAMPING_SQL = """SELECT file_id, line_no, 'intake' AS origin_label,
  '2026-07-01T00:00:00+00:00' AS run_time,
  CASE WHEN line_no IS NOT NULL THEN printf('batch_%05d', CAST(floor((line_no - 1) / 100000) + 1 AS BIGINT)) END AS batch_label
FROM intake_rows"""


def late_load_detection(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded earlier than the line before them in the same file.

    Positions come from a range-partitioned sort and the previous row from
    a window over buckets of positions, so a file holding most rows is still
    spread over all tasks.
    """
    from tablekeep.operators.numbering import ordered_positions, previous_row
    # Rows tied on (line, time) follow each other and only the first of
    # them can be late, so distinct (file, line, time) gives the same result
    # as distinct whole rows. It shuffles three fixed-width columns instead
    # of whole rows, and repeated copies collapse map-side.
    df = (intake(spark, root)
          .select("file_id", "line_no", parse_utc_text("loaded_at").alias("loaded_ts"))
          .filter(F.col("loaded_ts").isNotNull())
          .distinct())
    pos = ordered_positions(df, ["file_id"], [F.col("line_no"), F.col("loaded_ts")])
    withprev = previous_row(pos, ["file_id"], "pos", ["loaded_ts"], prefix="prev_")
    return (withprev.filter(F.col("loaded_ts") < F.col("prev_loaded_ts"))
            .select("file_id", "line_no", "loaded_ts", F.col("prev_loaded_ts").alias("prev_ts")))


LATE_LOAD_DETECTION_SQL = f"""WITH d AS (SELECT DISTINCT * FROM intake_rows),
p AS (SELECT file_id, line_no, {PARSED_TIME_SQL} AS loaded_ts FROM d),
o AS (SELECT file_id, line_no, loaded_ts,
  lag(loaded_ts) OVER (PARTITION BY file_id ORDER BY line_no, loaded_ts) AS prev_ts
  FROM p WHERE loaded_ts IS NOT NULL)
SELECT file_id, line_no, loaded_ts, prev_ts FROM o WHERE loaded_ts < prev_ts"""


def daily_row_budget(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    """Daily batches admitted in day order up to a row cap; the batch that
    crosses the cap is cut. Rows are reduced to one count per day first, so
    the ordered window runs over days, not rows."""
    days = (intake(spark, root).select(F.to_date(parse_utc_text("loaded_at")).alias("day"))
            .filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows")))
    from tablekeep.operators.progress import row_budget
    if cap is None:
        total = days.agg(F.sum("rows")).first()[0] or 0
        cap = int(total) // 2
    return row_budget(days, "day", "rows", cap)


DAILY_ROW_BUDGET_SQL = f"""WITH d AS (SELECT CAST({PARSED_TIME_SQL} AS DATE) AS day FROM intake_rows),
c AS (SELECT day, count(*)::BIGINT AS rows FROM d WHERE day IS NOT NULL GROUP BY day),
t AS (SELECT sum(rows) // 2 AS cap FROM c),
r AS (SELECT day, rows, coalesce(sum(rows) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM c)
SELECT day, rows, greatest(0, least(rows, (SELECT cap FROM t) - before))::BIGINT AS admitted FROM r"""


def group_batch_numbers(spark: SparkSession, root: str, batch_rows: int = 1000) -> DataFrame:
    """Rows numbered into fixed-size batches within each group, in key order
    (then file_id, line_no and the other columns, nulls first)."""
    from tablekeep.operators.numbering import batch_numbers
    df = with_key(intake(spark, root)).filter(group_present())
    staged = df.select(F.col("_group").alias("group_code"), F.col("_key").alias("key"),
                       *INTAKE_COLUMNS)
    order = [F.col("key"), *[F.col(c) for c in INTAKE_COLUMNS]]
    out = batch_numbers(staged, ["group_code"], order, batch_rows, keep=["key", "file_id", "line_no"])
    return out.select("group_code", "key", "file_id", "line_no", "batch_no")


GROUP_BATCH_NUMBERS_SQL = f"""WITH {KEYED_INTAKE_SQL}
SELECT grp AS group_code, key, file_id, line_no,
  CAST((row_number() OVER (PARTITION BY grp ORDER BY key, file_id NULLS FIRST, line_no NULLS FIRST,
    origin NULLS FIRST, entry NULLS FIRST, display_name NULLS FIRST, notes NULLS FIRST,
    loaded_at NULLS FIRST) - 1) // 1000 + 1 AS BIGINT) AS batch_no
FROM modeled WHERE grp IS NOT NULL"""
