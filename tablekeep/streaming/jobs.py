"""Structured Streaming jobs over staged files.

Each job reads new Parquet files from an inbox with a declared schema and
keeps its progress in a checkpoint folder, so a stopped job picks up exactly
the files it has not processed. run_available() processes what is present
and stops (Trigger.AvailableNow), which suits scheduled runs.

Stateful jobs (running dedup, latest checkpoint, event counts) use an
update-mode aggregation whose changed rows are appended per micro-batch to the
sink folder. After each run the sink is compacted: the latest row of every key
becomes the next version of a table, which is all that readers read. A run
stopped before that is made up for by the next one, and a micro-batch replayed
after a failure writes identical rows again, which changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tablekeep.functions.redact import redact_addresses
from tablekeep.functions.text import clean_value
from tablekeep.operators.keys import with_key
from tablekeep.operators.latest import checkpoint_order
from tablekeep.schemas import CHECKPOINTS, EVENTS, INTAKE_ROWS, LINEITEM, ORDERS
from tablekeep.sources import fs
from tablekeep.sources.tables import VersionedTable

FILES_PER_BATCH = 1000


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def incremental_load(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                     schema=INTAKE_ROWS) -> None:
    """Append every new file of the inbox to the target exactly once. The
    file sink commits through its metadata log, so a restart neither loses
    nor repeats a file."""
    src = _inbox(spark, inbox, schema)
    _finish(src.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(target))


def read_loaded(spark: SparkSession, target: str, schema=INTAKE_ROWS) -> DataFrame:
    """The target of incremental_load (only committed files)."""
    return spark.read.schema(schema).parquet(target)


def notes_redaction(spark: SparkSession, inbox: str, target: str, checkpoint: str) -> None:
    """Only redacted notes (file_id, line_no, notes_redacted) reach the sink."""
    src = _inbox(spark, inbox, INTAKE_ROWS)
    out = src.select("file_id", "line_no", redact_addresses("notes").alias("notes_redacted"))
    _finish(out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(target))


def _inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """New files of the inbox, a bounded number in each micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(inbox)


class KeyedSink:
    """Rows that replace earlier ones with the same key, as an update-mode
    stream sends them. `columns` are the rows' columns, the key's first."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: int = 1):
        self.spark, self.epochs, self.columns, self.keys = spark, f"{path}/epochs", schema.fieldNames(), schema.fieldNames()[:keys]
        self.table = VersionedTable(spark, f"{path}/table", StructType([*schema.fields, StructField("_epoch", LongType())]))

    def run(self, changes: DataFrame, checkpoint: str) -> None:
        """Process what the stream has, then compact what it sent."""
        def append(batch: DataFrame, epoch: int) -> None:
            batch.withColumn("_epoch", F.lit(epoch).cast("bigint")).write.mode("errorifexists").parquet(
                f"{self.epochs}/{epoch:012d}-{uuid.uuid4().hex[:8]}")
        _finish(changes.writeStream.outputMode("update").foreachBatch(append)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        self.compact()

    def compact(self) -> None:
        """Merge the micro-batches since the last time into the table."""
        merged = self.table.read()
        last = merged.agg(F.max("_epoch")).first()[0]
        new = [f"{self.epochs}/{name}" for name in fs.list_names(self.spark, self.epochs)
               if name[:12].isdigit() and (last is None or int(name[:12]) > last)]
        if new:
            rows = merged.unionByName(self.spark.read.schema(self.table.schema).parquet(*new))
            self.table.replace(rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(
                F.max_by(F.struct(*self.columns, "_epoch"), "_epoch").alias("row")).select("row.*"))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)


ENTRIES = StructType([StructField("entry", StringType()), StructField("display_name", StringType()), StructField("first_file_id", LongType())])


def entry_dedup(spark: SparkSession, inbox: str, sink: str, checkpoint: str) -> None:
    """Running dedup by normalized key: smallest non-blank trimmed name and
    smallest file_id per key, kept in the state store across restarts."""
    src = _inbox(spark, inbox, INTAKE_ROWS)
    keyed = with_key(src).filter(F.col("_valid"))
    agg = keyed.groupBy(F.col("_key").alias("entry")).agg(
        F.min(clean_value("display_name")).alias("display_name"),
        F.min("file_id").alias("first_file_id"))
    KeyedSink(spark, sink, ENTRIES).run(agg, checkpoint)


def read_entry_dedup(spark: SparkSession, sink: str) -> DataFrame:
    return KeyedSink(spark, sink, ENTRIES).read()


def checkpoint_state(spark: SparkSession, inbox: str, sink: str, checkpoint: str) -> None:
    """Latest checkpoint per partition while writes arrive; a late write
    older than the current state changes nothing."""
    src = _inbox(spark, inbox, CHECKPOINTS)
    cols = CHECKPOINTS.fieldNames()
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in
                          enumerate(checkpoint_order() + [F.col(c) for c in cols])])
    agg = src.groupBy("partition_key").agg(F.max_by(F.struct(*cols), ordering).alias("_r")) \
        .select("_r.*")
    KeyedSink(spark, sink, CHECKPOINTS).run(agg, checkpoint)


def read_checkpoint_state(spark: SparkSession, sink: str) -> DataFrame:
    return KeyedSink(spark, sink, CHECKPOINTS).read()


EVENT_VOLUME = StructType([StructField("hour_start", TimestampNTZType()), StructField("event_type", StringType()), StructField("events", LongType())])


def event_volume(spark: SparkSession, inbox: str, sink: str, checkpoint: str) -> None:
    """Events per hour and type while they arrive. The state remembers every
    event id of an hour and type, without a watermark, so an event sent again
    counts once however late it comes. Events without a time are left out."""
    hour = F.col("ts") - F.make_dt_interval(mins=F.minute("ts"), secs=F.expr("extract(SECOND FROM ts)"))
    events = _inbox(spark, inbox, EVENTS).filter("ts is not null").select(hour.alias("hour_start"), "event_type", "event_id")
    counts = events.dropDuplicates(["hour_start", "event_type", "event_id"]).groupBy("hour_start", "event_type").agg(F.count("*").alias("events"))
    KeyedSink(spark, sink, EVENT_VOLUME, keys=2).run(counts, checkpoint)


def read_event_volume(spark: SparkSession, sink: str) -> DataFrame:
    return KeyedSink(spark, sink, EVENT_VOLUME, keys=2).read()


ORDER_TOTALS = StructType([StructField("order_key", LongType()), StructField("orders", LongType()), StructField("month_start", DateType()),
                           StructField("lines", LongType()), StructField("revenue", DoubleType())])


def order_revenue(spark: SparkSession, orders: str, lines: str, sink: str, checkpoint: str) -> None:
    """Lines and revenue per order while orders and their lines arrive in two
    inboxes, in any order. Both streams meet in one aggregation by order key
    instead of a join: lines wait in their key's totals, however late the order comes."""
    none = lambda kind: F.lit(None).cast(kind)
    headers = _inbox(spark, orders, ORDERS).filter("o_orderkey is not null").select(
        F.col("o_orderkey").alias("order_key"), F.lit(1).alias("is_order"), F.trunc("o_orderdate", "month").alias("month_start"),
        F.lit(0).alias("is_line"), none("double").alias("revenue"))
    items = _inbox(spark, lines, LINEITEM).filter("l_orderkey is not null").select(
        F.col("l_orderkey").alias("order_key"), F.lit(0), none("date"), F.lit(1), F.col("l_extendedprice") * (1 - F.col("l_discount")))
    totals = headers.union(items).groupBy("order_key").agg(
        F.max("is_order").cast("long").alias("orders"), F.max("month_start").alias("month_start"), F.sum("is_line").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    KeyedSink(spark, sink, ORDER_TOTALS).run(totals, checkpoint)


def read_order_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Orders, lines and revenue per month, over the orders that have arrived and have a date."""
    return KeyedSink(spark, sink, ORDER_TOTALS).read().filter("month_start is not null").groupBy("month_start").agg(
        *[F.sum(c).alias(c) for c in ("orders", "lines", "revenue")])
