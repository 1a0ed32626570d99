"""Streaming jobs: each file is loaded once across restarts, and running
state equals the batch result over the whole input."""

from pyspark.sql import functions as F

from tablekeep.plans.common import intake
from tablekeep.plans.intake import entry_dedup_by_key
from tablekeep.streaming import jobs

from comparing import rows


def test_incremental_load_across_restarts(spark, sf001, out_dir):
    src = intake(spark, sf001)
    inbox, target, cp = out_dir + "/inbox", out_dir + "/target", out_dir + "/cp"
    src.filter("line_no <= 50").write.parquet(inbox + "/drop-1")
    jobs.incremental_load(spark, inbox + "/drop-*", target, cp)
    jobs.incremental_load(spark, inbox + "/drop-*", target, cp)
    assert jobs.read_loaded(spark, target).count() == src.filter("line_no <= 50").count()
    src.filter("line_no > 50").write.parquet(inbox + "/drop-2")
    jobs.incremental_load(spark, inbox + "/drop-*", target, cp)
    assert rows(jobs.read_loaded(spark, target)) == rows(src)


def test_streaming_dedup_equals_batch(spark, sf001, out_dir):
    src = intake(spark, sf001)
    inbox, sink, cp = out_dir + "/inbox", out_dir + "/sink", out_dir + "/cp"
    # later files first: order of arrival must not matter
    src.filter("file_id > 60").write.parquet(inbox + "/drop-1")
    jobs.entry_dedup(spark, inbox + "/drop-*", sink, cp)
    src.filter("file_id <= 60").write.parquet(inbox + "/drop-2")
    jobs.entry_dedup(spark, inbox + "/drop-*", sink, cp)
    got = jobs.read_entry_dedup(spark, sink)
    assert rows(got.select("entry", "display_name")) == rows(entry_dedup_by_key(spark, sf001))
    assert got.filter(F.col("first_file_id").isNull()).count() == 0
