"""Declared schemas of the staged tables. Readers use them instead of
inferring, so a drifted file fails loudly rather than changing types."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


WORKSPACES = _s(("group_code", StringType()), ("label", StringType()),
                ("region", StringType()), ("created_at", TimestampNTZType()),
                ("active", BooleanType()))

SOURCE_FILES = _s(("file_id", LongType()), ("path", StringType()),
                  ("size_bytes", LongType()), ("modified_at", TimestampNTZType()),
                  ("listed_at", TimestampNTZType()))

INTAKE_ROWS = _s(("file_id", LongType()), ("line_no", LongType()),
                 ("origin", StringType()), ("entry", StringType()),
                 ("display_name", StringType()), ("notes", StringType()),
                 ("loaded_at", StringType()))

EVENTS = _s(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()), ("event_type", StringType()),
            ("value", DoubleType()), ("props", StringType()))

ORDERS = _s(("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()), ("o_totalprice", DoubleType()),
            ("o_orderdate", TimestampNTZType()), ("o_orderpriority", StringType()))

LINEITEM = _s(("l_orderkey", LongType()), ("l_partkey", LongType()), ("l_suppkey", LongType()), ("l_linenumber", IntegerType()),
              ("l_quantity", DoubleType()), ("l_extendedprice", DoubleType()), ("l_discount", DoubleType()), ("l_tax", DoubleType()),
              ("l_returnflag", StringType()), ("l_linestatus", StringType()), ("l_shipdate", TimestampNTZType()))

FILE_REQUESTS = _s(("request_id", LongType()), ("query", StringType()),
                   ("requested_at", TimestampNTZType()))

CHECKPOINTS = _s(("partition_key", StringType()), ("last_batch", LongType()),
                 ("rows_seen", LongType()), ("rows_written", LongType()),
                 ("rows_rejected", LongType()), ("updated_at", TimestampNTZType()),
                 ("status", StringType()), ("run_id", LongType()))

EXPORT_BATCHES = _s(("run_id", LongType()), ("partition_key", StringType()),
                    ("batch_no", LongType()), ("file_path", StringType()),
                    ("rows_written", LongType()), ("rows_rejected", LongType()),
                    ("size_bytes", LongType()), ("written_at", TimestampNTZType()))

JOB_RUNS = _s(("job", StringType()), ("run_no", LongType()),
              ("started_at", TimestampNTZType()), ("initial_metric", LongType()),
              ("final_metric", LongType()), ("outcome", StringType()))

DOCUMENTS = _s(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
               ("source", StringType()), ("n_chars", LongType()))

CONVERSATIONS = _s(("conv_id", LongType()), ("turn", LongType()), ("role", StringType()), ("text", StringType()))

PAGES = _s(("page_id", LongType()), ("url", StringType()), ("html", StringType()))

TABLES = {
    "workspaces": WORKSPACES,
    "source_files": SOURCE_FILES,
    "intake_rows": INTAKE_ROWS,
    "file_requests": FILE_REQUESTS,
    "checkpoints": CHECKPOINTS,
    "export_batches": EXPORT_BATCHES,
    "job_runs": JOB_RUNS,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
    "pages": PAGES,
}
