"""Jobs over the export ledger: checkpoint writes, written batch files and
scheduled job runs. They decide what is done, what to resume, and whether a
run or a whole export is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from tablekeep.operators.keys import group_nonempty, with_key
from tablekeep.operators.latest import latest_batch_files, latest_by, latest_checkpoints
from tablekeep.operators.profile import export_totals, pending_work
from tablekeep.operators.progress import running_progress, stall_streak
from tablekeep.plans.common import (KEYED_INTAKE_SQL, LATEST_CHECKPOINT_SQL, checkpoints,
                                    export_batches, intake, job_runs, source_files, workspaces)
from tablekeep.session import ensure_checkpoint_dir, run_folder
from tablekeep.sources.tables import VersionedTable

CHECKPOINT_COLUMNS = ["partition_key", "last_batch", "rows_seen", "rows_written",
                      "rows_rejected", "updated_at", "status", "run_id"]


# --- checkpoints --------------------------------------------------------------

def checkpoint_rules() -> list:
    counters = ["last_batch", "rows_seen", "rows_written", "rows_rejected"]
    negative = F.lit(False)
    for c in counters:
        negative = negative | (F.col(c) < 0)
    return [
        ("bad_status", ~F.col("status").isin("init", "processing", "completed")),
        ("no_time", F.col("updated_at").isNull()),
        ("negative", negative),
        ("unbalanced", F.col("rows_written") + F.col("rows_rejected") != F.col("rows_seen")),
    ]


CHECKPOINT_STATUS_VALIDATION_SQL = """SELECT partition_key, run_id, last_batch, status, CASE
  WHEN status IS NULL OR status NOT IN ('init', 'processing', 'completed') THEN 'bad_status'
  WHEN updated_at IS NULL THEN 'no_time'
  WHEN last_batch < 0 OR rows_seen < 0 OR rows_written < 0 OR rows_rejected < 0 THEN 'negative'
  WHEN rows_written + rows_rejected <> rows_seen THEN 'unbalanced' END AS reason
FROM checkpoints"""


def checkpoint_regression_audit(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint writes whose batch or rows seen went below the previous
    write of the same run and partition. A (run, partition) holds one write
    per batch, so its window stays small."""
    df = checkpoints(spark, root).distinct().filter(F.col("updated_at").isNotNull())
    w = Window.partitionBy("run_id", "partition_key").orderBy("updated_at", "last_batch", "rows_seen")
    df = (df.withColumn("prev_last_batch", F.lag("last_batch").over(w))
          .withColumn("prev_rows_seen", F.lag("rows_seen").over(w)))
    return df.filter((F.col("last_batch") < F.col("prev_last_batch"))
                     | (F.col("rows_seen") < F.col("prev_rows_seen"))).select(
        "run_id", "partition_key", "updated_at", "last_batch", "prev_last_batch",
        "rows_seen", "prev_rows_seen")


CHECKPOINT_REGRESSION_AUDIT_SQL = """WITH d AS (SELECT DISTINCT * FROM checkpoints WHERE updated_at IS NOT NULL),
o AS (SELECT *, lag(last_batch) OVER w AS prev_last_batch, lag(rows_seen) OVER w AS prev_rows_seen
  FROM d WINDOW w AS (PARTITION BY run_id, partition_key ORDER BY updated_at, last_batch, rows_seen))
SELECT run_id, partition_key, updated_at, last_batch, prev_last_batch, rows_seen, prev_rows_seen
FROM o WHERE last_batch < prev_last_batch OR rows_seen < prev_rows_seen"""


def latest_checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_checkpoints(checkpoints(spark, root))


def _groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty groups of valid keys, with their valid rows."""
    df = with_key(intake(spark, root))
    return (df.filter(group_nonempty())
            .groupBy(F.col("_group").alias("group_code"))
            .agg(F.count(F.lit(1)).alias("rows")))


def pending_export_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups still to export: no checkpoint, or latest status not completed."""
    latest = latest_checkpoint_state(spark, root)
    done = latest.filter(F.col("status") == "completed").select(
        F.col("partition_key").alias("group_code"))
    return pending_work(_groups(spark, root), done, "group_code")


PENDING_EXPORT_GROUPS_SQL = f"""WITH {KEYED_INTAKE_SQL}, {LATEST_CHECKPOINT_SQL}
SELECT grp AS group_code, count(*)::BIGINT AS rows FROM modeled
WHERE grp <> '' AND grp NOT IN (SELECT partition_key FROM latest WHERE status = 'completed')
GROUP BY grp"""


def resume_points(groups: DataFrame, latest: DataFrame, key: str = "group_code") -> DataFrame:
    """Saved progress per group; batch 0, zero rows and 'init' without any."""
    saved = latest.select(F.col("partition_key").alias(key), "last_batch", "rows_seen",
                          "rows_written", "rows_rejected", "status", "updated_at")
    j = groups.join(saved, key, "left")
    return j.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["last_batch", "rows_seen", "rows_written", "rows_rejected"]],
                    F.coalesce(F.col("status"), F.lit("init")).alias("status"), "updated_at")


def workspace_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Every workspace with its saved export progress or the initial state."""
    ws = workspaces(spark, root).select("group_code")
    return resume_points(ws, latest_checkpoint_state(spark, root))


WORKSPACE_RESUME_POINTS_SQL = f"""WITH {LATEST_CHECKPOINT_SQL}
SELECT w.group_code, coalesce(l.last_batch, 0)::BIGINT AS last_batch, coalesce(l.rows_seen, 0)::BIGINT AS rows_seen,
  coalesce(l.rows_written, 0)::BIGINT AS rows_written, coalesce(l.rows_rejected, 0)::BIGINT AS rows_rejected,
  coalesce(l.status, 'init') AS status, l.updated_at
FROM workspaces w LEFT JOIN latest l ON l.partition_key = w.group_code"""


def export_resume_plan(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Per intake group: the saved progress (or a fresh start), the next
    batch to write, and whether the group is skipped as completed. The
    saved state is the checkpoint table, or JSON state at state_path
    (missing state meaning a fresh start for every group)."""
    if state_path is not None:
        from tablekeep.schemas import CHECKPOINTS
        from tablekeep.sources.state import load_state
        saved = load_state(spark, state_path, CHECKPOINTS)
    else:
        saved = checkpoints(spark, root)
    groups = _groups(spark, root).select("group_code")
    pts = resume_points(groups, latest_checkpoints(saved))
    return pts.select("group_code", "last_batch", "rows_seen", "rows_written", "rows_rejected",
                      "status", (F.col("last_batch") + 1).alias("next_batch"),
                      F.coalesce(F.col("status") == "completed", F.lit(False)).alias("skip"))


EXPORT_RESUME_PLAN_SQL = f"""WITH {KEYED_INTAKE_SQL}, {LATEST_CHECKPOINT_SQL},
g AS (SELECT DISTINCT grp AS group_code FROM modeled WHERE grp <> '')
SELECT g.group_code, coalesce(l.last_batch, 0)::BIGINT AS last_batch, coalesce(l.rows_seen, 0)::BIGINT AS rows_seen,
  coalesce(l.rows_written, 0)::BIGINT AS rows_written, coalesce(l.rows_rejected, 0)::BIGINT AS rows_rejected,
  coalesce(l.status, 'init') AS status, (coalesce(l.last_batch, 0) + 1)::BIGINT AS next_batch,
  coalesce(l.status = 'completed', false) AS skip
FROM g LEFT JOIN latest l ON l.partition_key = g.group_code"""


def completion_summary(groups: DataFrame, latest: DataFrame) -> DataFrame:
    """One row: groups_total, groups_completed, completed (all done, > 0).
    Groups are compared by key, not by counting checkpoints."""
    done = latest.filter(F.col("status") == "completed").select(
        F.col("partition_key").alias("group_code"), F.lit(True).alias("_done"))
    j = groups.select("group_code").distinct().join(done, "group_code", "left")
    return j.agg(F.count(F.lit(1)).alias("groups_total"),
                 F.count_if(F.coalesce(F.col("_done"), F.lit(False))).alias("groups_completed")) \
        .withColumn("completed", (F.col("groups_total") > 0)
                    & (F.col("groups_total") == F.col("groups_completed")))


def export_completion(spark: SparkSession, root: str) -> DataFrame:
    """Whether every intake group has a latest checkpoint with status completed."""
    return completion_summary(_groups(spark, root), latest_checkpoint_state(spark, root))


EXPORT_COMPLETION_CHECK_SQL = f"""WITH {KEYED_INTAKE_SQL}, {LATEST_CHECKPOINT_SQL},
g AS (SELECT DISTINCT grp AS group_code FROM modeled WHERE grp <> ''),
c AS (SELECT count(*)::BIGINT AS groups_total,
  count(*) FILTER (WHERE group_code IN (SELECT partition_key FROM latest WHERE status = 'completed'))::BIGINT AS groups_completed FROM g)
SELECT groups_total, groups_completed, groups_total > 0 AND groups_total = groups_completed AS completed FROM c"""


def run_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files listed and loaded, rows loaded, distinct entries, groups completed."""
    one = F.lit(1)
    listed = source_files(spark, root).agg(F.count(one).alias("files_listed"))
    loaded = with_key(intake(spark, root)).agg(
        F.count_distinct("file_id").alias("files_loaded"), F.count(one).alias("rows_loaded"),
        F.count_distinct(F.when(F.col("_valid"), F.col("_key"))).alias("entries"))
    done = latest_checkpoint_state(spark, root).agg(F.count_if(F.col("status") == "completed").alias("groups_completed"))
    # three one-row aggregates stacked and folded into one row (no cross join)
    stacked = listed.unionByName(loaded, allowMissingColumns=True).unionByName(done, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


RUN_STATE_SUMMARY_SQL = f"""WITH {KEYED_INTAKE_SQL}, {LATEST_CHECKPOINT_SQL}
SELECT (SELECT count(*) FROM source_files)::BIGINT AS files_listed,
  (SELECT count(DISTINCT file_id) FROM intake_rows)::BIGINT AS files_loaded,
  (SELECT count(*) FROM intake_rows)::BIGINT AS rows_loaded,
  (SELECT count(DISTINCT key) FROM modeled WHERE valid)::BIGINT AS entries,
  (SELECT count(*) FROM latest WHERE status = 'completed')::BIGINT AS groups_completed"""


# --- written batch files ------------------------------------------------------------

def retried_batch_resolution(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch file, the last write winning, with its retry count."""
    b = export_batches(spark, root)
    order = [F.col("written_at"), F.col("rows_written"), F.col("size_bytes")]
    cols = b.columns
    tie = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order + [F.col(x) for x in cols])])
    out = b.groupBy("file_path").agg(F.max_by(F.struct(*cols), tie).alias("_r"),
                                     (F.count(F.lit(1)) - 1).alias("retries"))
    return out.select("file_path", *[F.col("_r." + c).alias(c) for c in cols if c != "file_path"],
                      F.col("retries").cast("bigint"))


RETRIED_BATCH_RESOLUTION_SQL = """SELECT file_path, run_id, partition_key, batch_no, rows_written, rows_rejected,
  size_bytes, written_at, retries FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, rows_written DESC,
    size_bytes DESC NULLS LAST) AS rn, (count(*) OVER (PARTITION BY file_path) - 1)::BIGINT AS retries
  FROM export_batches) WHERE rn = 1"""

_LATEST_FILES_SQL = """files AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path
  ORDER BY written_at DESC, rows_written DESC) AS rn FROM export_batches) WHERE rn = 1)"""


def export_batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per export partition: batch files, rows exported, and the next batch."""
    files = latest_batch_files(export_batches(spark, root))
    return (files.groupBy("partition_key")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows_written").cast("bigint").alias("rows"),
                 F.max("batch_no").alias("last_batch"))
            .withColumn("next_batch", F.col("last_batch") + 1))


EXPORT_BATCH_INVENTORY_SQL = f"""WITH {_LATEST_FILES_SQL}
SELECT partition_key, count(*)::BIGINT AS files, sum(rows_written)::BIGINT AS rows,
  max(batch_no) AS last_batch, max(batch_no) + 1 AS next_batch FROM files GROUP BY partition_key"""


def export_totals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Batches, written and rejected rows per partition and overall (ROLLUP)."""
    return export_totals(latest_batch_files(export_batches(spark, root)), "partition_key")


EXPORT_TOTALS_ROLLUP_SQL = f"""WITH {_LATEST_FILES_SQL}
SELECT partition_key, grouping(partition_key) = 1 AS is_total, count(*)::BIGINT AS batches,
  sum(rows_written)::BIGINT AS rows_written, sum(rows_rejected)::BIGINT AS rows_rejected
FROM files GROUP BY ROLLUP (partition_key)"""


def running_export_progress(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative rows and status after each batch, per run and partition."""
    b = export_batches(spark, root)
    one = latest_by(b, ["run_id", "partition_key", "batch_no"], [F.col("written_at"), F.col("rows_written")])
    out = running_progress(one, ["run_id", "partition_key"], "batch_no", "rows_written")
    return out.select("run_id", "partition_key", "batch_no", "rows_written", "cum_rows", "status")


RUNNING_EXPORT_PROGRESS_SQL = """WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id,
  partition_key, batch_no ORDER BY written_at DESC, rows_written DESC) AS rn FROM export_batches) WHERE rn = 1)
SELECT run_id, partition_key, batch_no, rows_written,
  sum(rows_written) OVER (PARTITION BY run_id, partition_key ORDER BY batch_no)::BIGINT AS cum_rows,
  CASE WHEN batch_no = max(batch_no) OVER (PARTITION BY run_id, partition_key) THEN 'completed'
       ELSE 'processing' END AS status FROM one"""


def export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows logged in batch files against each run's latest checkpoint."""
    files = latest_batch_files(export_batches(spark, root))
    logged = files.groupBy("run_id", "partition_key").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("rows_written").cast("bigint").alias("logged_rows"))
    order = [F.col("updated_at"), F.col("last_batch"), F.col("rows_seen")]
    ck = latest_by(checkpoints(spark, root), ["run_id", "partition_key"], order).select(
        "run_id", "partition_key", F.col("rows_written").alias("checkpoint_rows"), "last_batch")
    j = logged.join(ck, ["run_id", "partition_key"], "full")
    return j.select("run_id", "partition_key",
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce("logged_rows", F.lit(0)).cast("bigint").alias("logged_rows"),
                    "checkpoint_rows", "last_batch",
                    F.coalesce(F.coalesce("logged_rows", F.lit(0)) == F.col("checkpoint_rows"),
                               F.lit(False)).alias("matches"))


EXPORT_RECONCILIATION_SQL = f"""WITH {_LATEST_FILES_SQL},
logged AS (SELECT run_id, partition_key, count(*) AS batches, sum(rows_written) AS logged_rows
  FROM files GROUP BY run_id, partition_key),
ck AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, partition_key
  ORDER BY updated_at DESC NULLS LAST, last_batch DESC, rows_seen DESC) AS rn FROM checkpoints) WHERE rn = 1)
SELECT coalesce(l.run_id, c.run_id) AS run_id, coalesce(l.partition_key, c.partition_key) AS partition_key,
  coalesce(l.batches, 0)::BIGINT AS batches, coalesce(l.logged_rows, 0)::BIGINT AS logged_rows,
  c.rows_written AS checkpoint_rows, c.last_batch,
  coalesce(coalesce(l.logged_rows, 0) = c.rows_written, false) AS matches
FROM logged l FULL OUTER JOIN ck c ON l.run_id = c.run_id AND l.partition_key = c.partition_key"""


def run_completion_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run: partitions it wrote batches for, how many ended with a
    completed checkpoint of that run, and whether all did."""
    parts = export_batches(spark, root).select("run_id", "partition_key").distinct()
    order = [F.col("updated_at"), F.col("last_batch"), F.col("rows_seen"),
             F.coalesce(F.col("status") == F.lit("completed"), F.lit(False))]
    ck = latest_by(checkpoints(spark, root), ["run_id", "partition_key"], order) \
        .filter(F.col("status") == "completed").select("run_id", "partition_key", F.lit(True).alias("_done"))
    j = parts.join(ck, ["run_id", "partition_key"], "left")
    return (j.groupBy("run_id").agg(F.count(F.lit(1)).alias("partitions"),
                                    F.count_if(F.coalesce("_done", F.lit(False))).alias("completed_partitions"))
            .withColumn("completed", (F.col("partitions") > 0)
                        & (F.col("partitions") == F.col("completed_partitions"))))


RUN_COMPLETION_CHECK_SQL = """WITH parts AS (SELECT DISTINCT run_id, partition_key FROM export_batches),
ck AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, partition_key
  ORDER BY updated_at DESC NULLS LAST, last_batch DESC, rows_seen DESC,
  coalesce(status = 'completed', false) DESC) AS rn FROM checkpoints) WHERE rn = 1),
j AS (SELECT p.run_id, coalesce(c.status = 'completed', false) AS done FROM parts p
  LEFT JOIN ck c ON c.run_id = p.run_id AND c.partition_key = p.partition_key)
SELECT run_id, count(*)::BIGINT AS partitions, count(*) FILTER (WHERE done)::BIGINT AS completed_partitions,
  count(*) > 0 AND count(*) = count(*) FILTER (WHERE done) AS completed FROM j GROUP BY run_id"""


# --- job runs -------------------------------------------------------------------

def _stall_streaks(runs: DataFrame) -> DataFrame:
    stalled = F.coalesce(F.col("final_metric"), F.lit(0)) <= F.coalesce(F.col("initial_metric"), F.lit(0))
    order = [F.col("run_no"), F.col("started_at"), F.col("final_metric"),
             F.col("initial_metric"), F.col("outcome")]
    return stall_streak(runs, ["job"], order, stalled)


def run_stall_streak(spark: SparkSession, root: str) -> DataFrame:
    """After each run, the consecutive runs without progress up to it."""
    return _stall_streaks(job_runs(spark, root).distinct()).select("job", "run_no", "started_at", "runs_without_progress")


RUN_STALL_STREAK_SQL = """WITH d AS (SELECT DISTINCT * FROM job_runs),
o AS (SELECT *, row_number() OVER (PARTITION BY job ORDER BY run_no, started_at, final_metric NULLS FIRST,
  initial_metric, outcome NULLS FIRST) AS pos,
  coalesce(final_metric, 0) <= coalesce(initial_metric, 0) AS stalled FROM d),
r AS (SELECT *, coalesce(max(CASE WHEN NOT stalled THEN pos END) OVER (PARTITION BY job ORDER BY pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_reset FROM o)
SELECT job, run_no, started_at, (pos - last_reset)::BIGINT AS runs_without_progress FROM r"""


PROGRESS_STATE = StructType([StructField("job", StringType()), StructField("runs", LongType()),
                             StructField("last_run_no", LongType()),
                             StructField("runs_without_progress", LongType()),
                             StructField("last_run", StructType([StructField(c, t) for c, t in (
                                 ("run_no", LongType()), ("started_at", TimestampNTZType()), ("final_metric", LongType()),
                                 ("initial_metric", LongType()), ("outcome", StringType()))]))])


def job_progress_tracking(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Per job: distinct runs, last run number, and the stall counter after
    its last run. The counters are kept in a state table (under state_path, or
    a new folder in the work folder): only runs after the saved ones are
    counted, and a counter goes on from its saved value until a run makes
    progress."""
    state = VersionedTable(spark, state_path or run_folder(spark, "job_progress"), PROGRESS_STATE)
    saved = state.read().select("job", *[F.col(c).alias(f"saved_{c}") for c in PROGRESS_STATE.fieldNames()[1:]])
    last_run = F.struct(*PROGRESS_STATE["last_run"].dataType.fieldNames())
    new = job_runs(spark, root).distinct().join(saved, "job", "left").filter(
        F.col("saved_last_run").isNull() | (last_run > F.col("saved_last_run")))
    counted = _stall_streaks(new.select(*job_runs(spark, root).columns)).groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"), F.max("run_no").alias("last_run_no"), F.max(last_run).alias("last_run"),
        F.max_by("runs_without_progress", "_pos").alias("streak"))
    before = lambda c: F.coalesce(F.col(f"saved_{c}"), F.lit(0))
    unbroken = F.coalesce(F.col("streak") == F.col("runs"), F.lit(True))
    state.replace(saved.join(counted, "job", "full").select(
        "job", (before("runs") + F.coalesce("runs", F.lit(0))).alias("runs"),
        F.coalesce("last_run_no", "saved_last_run_no").alias("last_run_no"),
        (F.coalesce("streak", F.lit(0)) + F.when(unbroken, before("runs_without_progress")).otherwise(0))
        .alias("runs_without_progress"), F.coalesce("last_run", "saved_last_run").alias("last_run")))
    return state.read().drop("last_run")


JOB_PROGRESS_TRACKING_SQL = f"""WITH s AS ({RUN_STALL_STREAK_SQL.replace(
    'SELECT job, run_no, started_at, (pos - last_reset)::BIGINT AS runs_without_progress FROM r',
    'SELECT job, run_no, pos, (pos - last_reset)::BIGINT AS runs_without_progress FROM r')})
SELECT job, count(*)::BIGINT AS runs, max(run_no) AS last_run_no,
  arg_max(runs_without_progress, pos)::BIGINT AS runs_without_progress FROM s GROUP BY job"""


STALL_STATE = StructType([StructField("job", StringType()), StructField("stall", LongType()), StructField("last_day", DateType())])


def stalled_jobs_by_day(runs: DataFrame, saved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per day with a run: `runs`, `jobs_known`, `jobs_stalled` and
    `longest_stall` at its end; and every job's counter after the last run, as
    in STALL_STATE. `runs` are later than the days that `saved` covers.

    A counter holds from one day with runs of its job to the next, so jobs are
    counted where such an interval begins and ends. Only the counts per day and
    counter value are spread over the calendar, never a row per job and day."""
    stalled = F.coalesce(F.col("final_metric"), F.lit(0)) <= F.col("initial_metric")
    order = [F.col("started_at"), F.col("run_no"), F.coalesce(F.col("final_metric"), F.lit(0)), F.col("initial_metric")]
    after = stall_streak(runs.distinct().withColumn("run_date", F.to_date("started_at")), ["job"], order, stalled, "stall")
    ends = after.groupBy("job", "run_date").agg(F.count("*").alias("runs"), F.max("_pos").alias("pos"), F.max_by("stall", "_pos").alias("stall"))
    before = saved.select("job", F.col("stall").alias("before"))
    # Without progress in these runs, the counter goes on from the saved one.
    ends = ends.join(before, "job", "left").withColumn(
        "stall", F.col("stall") + F.when(F.col("stall") == F.col("pos"), F.coalesce("before", F.lit(0))).otherwise(0)).withColumn(
        "new", F.col("before").isNull() & (F.col("pos") == F.col("runs"))).checkpoint()
    known = ends.select("job", "run_date", "stall").union(saved.select("job", "last_day", "stall"))
    intervals = known.withColumn("until", F.lead("run_date").over(Window.partitionBy("job").orderBy("run_date")))
    steps = intervals.filter("stall > 0").select("stall", F.explode(F.array(
        F.struct(F.col("run_date").alias("day"), F.lit(1).alias("jobs")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("jobs")))).alias("step"))
    steps = steps.filter("step.day is not null").groupBy("stall", "step.day").agg(F.sum("step.jobs").alias("jobs"))
    same = Window.partitionBy("stall").orderBy("day")
    spans = steps.select("stall", "day", F.sum("jobs").over(same).alias("jobs"), F.lead("day").over(same).alias("until")).filter("jobs > 0")
    days = ends.groupBy("run_date").agg(F.sum("runs").alias("runs"), F.count_if("new").alias("new"))
    last = days.agg(F.max("run_date").alias("last"))
    daily = spans.join(F.broadcast(last)).select("stall", "jobs", F.explode(F.expr(
        "sequence(day, greatest(day, coalesce(date_sub(until, 1), last)))")).alias("run_date")).groupBy("run_date").agg(
        F.sum("jobs").alias("jobs_stalled"), F.max("stall").alias("longest_stall"))
    earlier = F.broadcast(saved.agg(F.count("*").alias("earlier")))
    report = days.join(earlier).join(daily, "run_date", "left").select(
        "run_date", "runs", (F.col("earlier") + F.sum("new").over(Window.orderBy("run_date"))).alias("jobs_known"),
        F.coalesce("jobs_stalled", F.lit(0)).alias("jobs_stalled"), F.coalesce("longest_stall", F.lit(0)).alias("longest_stall"))
    return report, known.groupBy("job").agg(F.max_by("stall", "run_date").alias("stall"), F.max("run_date").alias("last_day"))


def daily_stalled_jobs(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """After each day, how many scheduled jobs are stalled: their latest runs
    made no progress. Every job's counter is saved under `state_path`; a later
    call goes on from there and reports the days since."""
    ensure_checkpoint_dir(spark)
    state = VersionedTable(spark, state_path or run_folder(spark, "daily_stalled_jobs"), STALL_STATE)
    saved = state.read()
    done = saved.agg(F.max("last_day")).first()[0]
    runs = job_runs(spark, root)
    report, counters = stalled_jobs_by_day(runs if done is None else runs.filter(F.to_date("started_at") > F.lit(done)), saved)
    state.replace(counters)
    return report


DAILY_STALLED_JOBS_SQL = """WITH d AS (SELECT DISTINCT * FROM job_runs),
o AS (SELECT *, started_at::DATE AS day, coalesce(final_metric, 0) <= initial_metric AS stalled,
  row_number() OVER (PARTITION BY job ORDER BY started_at, run_no, coalesce(final_metric, 0), initial_metric) AS pos FROM d),
r AS (SELECT *, pos - coalesce(max(CASE WHEN NOT stalled THEN pos END) OVER (PARTITION BY job ORDER BY pos), 0) AS stall FROM o),
days AS (SELECT day, count(*) AS runs FROM o GROUP BY day),
ends AS (SELECT days.day, job, arg_max(stall, pos) AS stall FROM days JOIN r ON r.day <= days.day GROUP BY days.day, job)
SELECT day AS run_date, any_value(runs) AS runs, count(*) AS jobs_known, count(*) FILTER (stall > 0) AS jobs_stalled,
  max(stall)::BIGINT AS longest_stall FROM ends JOIN days USING (day) GROUP BY day"""
