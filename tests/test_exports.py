"""Writers: read-back equality, file sizes, repeated loads and saved state."""

import datetime as dt

from pyspark.sql import functions as F

from tablekeep.plans.common import checkpoints, intake
from tablekeep.plans.exports import CheckpointState, export_completion_check
from tablekeep.plans.tables import replace_with_dedup
from tablekeep.schemas import INTAKE_ROWS
from tablekeep.sources.tables import (VersionedTable, append_with_quarantine, read_loads,
                                      table_append)

from comparing import rows


def test_versioned_replace_keeps_old_version(spark, sf001, out_dir):
    t = VersionedTable(spark, out_dir, INTAKE_ROWS)
    t.replace(intake(spark, sf001))
    v1 = t.current_version()
    replace_with_dedup(t)
    once = rows(t.read())
    replace_with_dedup(t)
    assert rows(t.read()) == once
    assert t.read(v1).count() == intake(spark, sf001).count()


def test_append_is_idempotent_per_load(spark, sf001, out_dir):
    src = intake(spark, sf001)
    n1 = table_append(spark, src.filter("line_no <= 10"), out_dir, INTAKE_ROWS, "a")
    table_append(spark, src.filter("line_no <= 10"), out_dir, INTAKE_ROWS, "a")
    n2 = table_append(spark, src.filter("line_no > 10"), out_dir, INTAKE_ROWS, "b")
    back = read_loads(spark, out_dir, INTAKE_ROWS)
    assert n1 + n2 == back.count() == src.count()
    assert rows(back) == rows(src)


def test_quarantine_split(spark, out_dir):
    df = spark.createDataFrame([(1, "ok"), (2, None), (3, "bad")], "id long, v string")
    reason = F.when(F.col("v").isNull(), "missing").when(F.col("v") == "bad", "unparsable")
    counts = append_with_quarantine(df, reason, out_dir + "/load")
    assert counts == {"accepted": 1, "rejected": 2}
    q = spark.read.parquet(out_dir + "/load/outcome=quarantine")
    assert sorted((r.id, r.reason) for r in q.collect()) == [(2, "missing"), (3, "unparsable")]


def test_state_upsert_order_free(spark, sf001, out_dir):
    ck = checkpoints(spark, sf001)
    a, b = CheckpointState(spark, out_dir + "/a"), CheckpointState(spark, out_dir + "/b")
    a.merge(ck)
    b.merge(ck.filter("run_id % 2 = 1"))
    b.merge(ck.filter("run_id % 2 = 0 or run_id is null"))
    b.merge(ck)
    assert rows(a.read()) == rows(b.read())


def test_job_progress_goes_on_from_saved_state(spark, out_dir):
    from tablekeep.plans.ledger import job_progress_tracking
    runs = [("a", 1, 0, 5), ("a", 2, 5, 5), ("a", 3, 5, 5), ("a", 4, 5, 9), ("a", 5, 9, 9)]
    want = [(2, 2, 1), (3, 3, 2), (3, 3, 2), (5, 5, 1)]
    for upto, expected in zip([2, 3, 3, 5], want):
        made = [(j, n, dt.datetime(2026, 3, n), i, f, "ok") for j, n, i, f in runs[:upto]]
        spark.createDataFrame(made, "job string, run_no long, started_at timestamp_ntz, initial_metric long, final_metric long, "
                              "outcome string").write.mode("overwrite").parquet(out_dir + "/job_runs.parquet")
        got = job_progress_tracking(spark, out_dir, out_dir + "/state").first()
        assert (got.runs, got.last_run_no, got.runs_without_progress) == expected


def test_export_inventory_from_files(spark, sf001, out_dir):
    from tablekeep.plans.exports import sharded_listing_export
    from tablekeep.sources.exports import export_inventory
    listed = sharded_listing_export(spark, sf001, 50, out_dir).groupBy("shard").count().collect()
    got = {r.shard: (r.rows, r.next_batch - r.files) for r in export_inventory(spark, out_dir, "shard").collect()}
    assert got == {r["shard"]: (r["count"], 1) for r in listed}


def test_checkpoint_validation_writes_both_tables(spark, sf001, out_dir):
    from tablekeep.plans.exports import checkpoint_status_validation
    out = out_dir + "/validation"
    got = checkpoint_status_validation(spark, sf001, out)
    valid = spark.read.parquet(out + "/outcome=accepted")
    bad = spark.read.parquet(out + "/outcome=quarantine")
    assert valid.count() + bad.count() == got.count() == checkpoints(spark, sf001).count()
    assert valid.filter("reason is not null").count() == 0
    assert bad.filter("reason is null").count() == 0


def test_file_manifest_reads_metadata_only(spark, out_dir):
    import os
    from tablekeep.sources.manifest import file_manifest
    os.makedirs(out_dir + "/in/sub")
    for name, size in [("a.txt", 10), ("b.TXT", 5), ("c.csv", 0), ("d.bin", 3), ("sub/e.tsv", 2000),
                       ("sub/noext", 4), ("f.txt.gz", 7)]:
        with open(f"{out_dir}/in/{name}", "wb") as f:
            f.write(b"x" * size)
    m = file_manifest(spark, out_dir + "/in", ["txt", "csv", "tsv"], 1000)
    got = sorted((os.path.basename(r.path), r.extension, r.size_bytes) for r in m.collect())
    assert got == [("a.txt", "txt", 10), ("b.TXT", "txt", 5)]
    assert "content" not in m._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1][:80]


def test_load_retry_is_not_duplicated(spark, sf001, out_dir):
    src = intake(spark, sf001).filter("line_no <= 5")
    n1 = table_append(spark, src, out_dir, INTAKE_ROWS, "x")
    n2 = table_append(spark, src, out_dir, INTAKE_ROWS, "x")
    assert n1 == n2 == read_loads(spark, out_dir, INTAKE_ROWS).count()


def test_append_loads_and_merge_pieces(spark, sf001, out_dir):
    src = intake(spark, sf001)
    first = F.coalesce(F.col("file_id") < 50, F.lit(False))
    from tablekeep.plans.exports import append_loads, merge_checkpoint_writes
    back = append_loads(spark, [("a", src.filter(first)), ("b", src.filter(~first)), ("a", src)],
                        out_dir + "/loads")
    assert rows(back) == rows(src)
    ck = checkpoints(spark, sf001)
    late = F.coalesce(F.col("run_id") > 2, F.lit(False))
    merged = merge_checkpoint_writes(spark, [ck.filter(late), ck.filter(~late)], out_dir + "/state")
    once = CheckpointState(spark, out_dir + "/once")
    once.merge(ck)
    assert rows(merged) == rows(once.read())
