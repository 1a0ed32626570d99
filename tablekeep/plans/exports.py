"""Jobs that write: staged loads, quarantine, projected and sharded
exports, exports by event type, JSON state and the state table.

Each job writes under a folder of its own (``out``, by default a new folder
in the shared work folder) and returns what it wrote, read back.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tablekeep.functions.text import is_blank
from tablekeep.functions.times import parse_utc_text
from tablekeep.operators.latest import latest_checkpoints
from tablekeep.operators.numbering import dense_ids
from tablekeep.functions.text import WHITE_SPACE
from tablekeep.plans.common import PARSED_TIME_SQL, checkpoints, intake, source_files
from tablekeep.schemas import CHECKPOINTS, INTAKE_ROWS
from tablekeep.session import run_folder
from tablekeep.sources.exports import export_partitioned, export_sharded, parquet_export, shard_of
from tablekeep.sources.state import load_state, save_state
from tablekeep.sources.tables import VersionedTable, append_with_quarantine, read_loads, table_append

log = logging.getLogger(__name__)


def append_loads(spark: SparkSession, loads: Sequence[tuple[str, DataFrame]],
                 out: str | None = None) -> DataFrame:
    """Append each (load_id, rows) in turn to a staging table of intake rows,
    creating it when absent and logging each load's row count; the table
    read back. A load id already committed is not appended again."""
    out = out or run_folder(spark, "staged_loads")
    for load_id, part in loads:
        n = table_append(spark, part, out, INTAKE_ROWS, load_id)
        log.info("load %s added %d rows to %s", load_id, n, out)
    return read_loads(spark, out, INTAKE_ROWS)


QUARANTINE_SCHEMA = StructType(INTAKE_ROWS.fields + [
    StructField("loaded_ts", TimestampNTZType(), True),
    StructField("reason", StringType(), True), StructField("outcome", StringType(), True)])


def time_reason(loaded_at: str = "loaded_at"):
    ts = parse_utc_text(loaded_at)
    return F.when(is_blank(loaded_at), F.lit("missing")).when(ts.isNull(), F.lit("unparsable"))


def quarantined_time_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows with parsed load times; rows whose time is missing or unparsable
    go to the quarantine partition with their reason, in the same pass."""
    out = out or run_folder(spark, "quarantined_time_load")
    staged = intake(spark, root).withColumn("loaded_ts", parse_utc_text("loaded_at"))
    counts = append_with_quarantine(staged, time_reason(), out)
    log.info("accepted %d, quarantined %d rows", counts["accepted"], counts["rejected"])
    back = spark.read.schema(QUARANTINE_SCHEMA).parquet(out)
    return back.select("file_id", "line_no", "entry", "loaded_ts", "reason")


QUARANTINED_TIME_LOAD_SQL = f"""WITH p AS (SELECT file_id, line_no, entry, loaded_at, {PARSED_TIME_SQL} AS loaded_ts
  FROM intake_rows)
SELECT file_id, line_no, entry, loaded_ts, CASE
  WHEN loaded_at IS NULL OR trim(loaded_at, '{WHITE_SPACE}') = '' THEN 'missing'
  WHEN loaded_ts IS NULL THEN 'unparsable' END AS reason FROM p"""


def projected_parquet_export(spark: SparkSession, root: str, out: str | None = None,
                             cols=("file_id", "line_no", "entry")) -> DataFrame:
    """Chosen intake columns written as Snappy Parquet, read back."""
    out = out or run_folder(spark, "projected_parquet_export")
    parquet_export(intake(spark, root), list(cols), out)
    return spark.read.parquet(out)


PROJECTED_PARQUET_EXPORT_SQL = "SELECT file_id, line_no, entry FROM intake_rows"


def sharded_listing_export(spark: SparkSession, root: str, rows_per_shard: int = 1000,
                           out: str | None = None) -> DataFrame:
    """Listing numbered by file_id and written as one folder per shard of
    rows_per_shard consecutive ids (the last shorter), read back."""
    out = out or run_folder(spark, "sharded_listing_export")
    numbered = dense_ids(source_files(spark, root).select("file_id", "path"), [F.col("file_id")])
    export_sharded(numbered.withColumn("shard", shard_of(F.col("row_id"), rows_per_shard)), "shard", out)
    schema = StructType([StructField("file_id", LongType()), StructField("path", StringType()),
                         StructField("row_id", LongType()), StructField("shard", LongType())])
    return spark.read.schema(schema).parquet(out).select("file_id", "path", "row_id", "shard")


SHARDED_LISTING_EXPORT_SQL = """SELECT file_id, path, row_number() OVER (ORDER BY file_id)::BIGINT AS row_id,
  ((row_number() OVER (ORDER BY file_id) - 1) // 1000 + 1)::BIGINT AS shard FROM source_files"""


def event_type_export(spark: SparkSession, root: str, max_rows_per_file: int = 1_000_000,
                      out: str | None = None) -> DataFrame:
    """Events written to one folder per event type, no file over
    max_rows_per_file rows, and read back. Exporting to the same folder again
    replaces what was there."""
    return export_partitioned(spark.read.parquet(f"{root}/events.parquet"), "event_type",
                              out or run_folder(spark, "event_type_export"), max_rows_per_file)


EVENT_TYPE_EXPORT_SQL = "SELECT * FROM events"


def checkpoint_state_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkpoints saved as JSON state and loaded back with the declared schema."""
    out = out or run_folder(spark, "checkpoint_state")
    save_state(checkpoints(spark, root), out, CHECKPOINTS)
    return load_state(spark, out, CHECKPOINTS)


CHECKPOINT_STATE_ROUNDTRIP_SQL = "SELECT * FROM checkpoints"


def checkpoint_status_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkpoint rows split in one pass: valid rows to the state table
    (``outcome=accepted``), rows with an unknown status or broken counters
    to the quarantine table with their reason; both read back."""
    from tablekeep.plans.ledger import checkpoint_rules
    from tablekeep.operators.rules import reject_reason
    out = out or run_folder(spark, "checkpoint_validation")
    counts = append_with_quarantine(checkpoints(spark, root), reject_reason(checkpoint_rules()), out)
    log.info("checkpoints: %d valid, %d quarantined", counts["accepted"], counts["rejected"])
    schema = StructType(CHECKPOINTS.fields + [StructField("reason", StringType()),
                                              StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(out).select(
        "partition_key", "run_id", "last_batch", "status", "reason")


class CheckpointState:
    """State table with the latest checkpoint per partition. merge() is an
    upsert: a stale write never replaces a newer state, and merging the same
    rows again, in another order or in pieces, leaves the same table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, CHECKPOINTS)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, writes: DataFrame) -> int:
        merged = latest_checkpoints(self.read().unionByName(writes.select(*CHECKPOINTS.fieldNames())))
        return self.table.replace(merged)


def merge_checkpoint_writes(spark: SparkSession, pieces: Sequence[DataFrame],
                            out: str | None = None) -> DataFrame:
    """Merge pieces of checkpoint writes into the state table in turn (an
    upsert keyed by partition_key, see CheckpointState); the state read back."""
    state = CheckpointState(spark, out or run_folder(spark, "checkpoint_state"))
    for piece in pieces:
        state.merge(piece)
    return state.read()


def export_completion_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether every intake group's latest checkpoint is completed. Each check
    writes a folder of its own under ``out/checks``, named by its time: the
    completion flag (1 or 0) and, when complete, the run state with status
    completed. A scheduled check can use the same ``out`` every time."""
    import datetime as dt
    import json

    from tablekeep.plans.ledger import export_completion
    from tablekeep.sources import fs
    out = out or run_folder(spark, "completion")
    summary = export_completion(spark, root).cache()
    row = summary.first()
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    check = f"{out}/checks/{re.sub('[^0-9]', '', now)[:20]}"
    fs.write_text(spark, f"{check}/completion_flag", "1" if row["completed"] else "0")
    if row["completed"]:
        fs.write_text(spark, f"{check}/run_state.json", json.dumps({"status": "completed", "completed_at": now}))
    return summary
