"""Exports that replace, purges of several tables, and jobs that go on from
saved state, on small tables worked out by hand."""

import datetime as dt

import pytest
from comparing import rows
from pyspark.sql import functions as F

from tablekeep.plans import audits, exports, ledger, tables
from tablekeep.schemas import EVENTS
from tablekeep.sources.tables import TableSet
from tablekeep.streaming import jobs

NOON = dt.datetime(2026, 3, 1, 12, 30, 15, 123456)


def events(spark, values):
    """Events (id, type, time) with the other columns filled."""
    return spark.createDataFrame([(i, ts, 1, kind, 0.5, None) for i, kind, ts in values], EVENTS)


def test_event_types_come_back_as_they_were(spark, out_dir):
    kinds = [None, "", " ", "007", "7", "a/b", "a_b", "A_b", "null", "é=%", "x" * 400, "__HIVE_DEFAULT_PARTITION__"]
    given = events(spark, [(i, k, NOON) for i, k in enumerate(kinds * 3)])
    given.write.parquet(out_dir + "/events.parquet")
    for _ in range(2):
        back = exports.event_type_export(spark, out_dir, 2, out_dir + "/out")
        assert rows(back) == rows(given)
    files = back.groupBy(F.col("_metadata.file_path").alias("file"), "event_type").count().collect()
    assert max(f["count"] for f in files) <= 2 and len({f.file.rsplit("/", 2)[1] for f in files}) == len(kinds)


def test_purge_keeps_what_the_rules_keep(spark, out_dir):
    old, new = dt.datetime(1999, 12, 31, 23), dt.datetime(2000, 1, 1)
    orders = spark.createDataFrame([(1, 10, old), (2, 10, new), (3, 11, old), (4, None, old), (5, 12, None)],
                                   "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 1), (99, 1)], "l_orderkey long, l_linenumber long")
    customers = spark.createDataFrame([(10,), (11,), (12,), (13,)], "c_custkey long")
    for name, df in (("orders", orders), ("lineitem", lines), ("customer", customers)):
        df.write.parquet(f"{out_dir}/{name}.parquet")
    got = tables.retention_purge(spark, out_dir, out=out_dir + "/purged")
    assert {tuple(r) for r in got.collect()} == {("orders", 5, 3, 2), ("lineitem", 5, 3, 2), ("customer", 4, 1, 3)}
    purged = TableSet(spark, out_dir + "/purged")
    left = {name: purged.read(name) for name in ("orders", "lineitem", "customer")}
    assert {r.c_custkey for r in left["customer"].collect()} == {10, 12, 13}
    again = tables.without_expired(**left, before="2000-01-01")
    assert all(rows(again[name]) == rows(df) for name, df in left.items())


def test_tables_change_together_or_not_at_all(spark, out_dir):
    pair = TableSet(spark, out_dir)
    pair.replace({"a": spark.range(3), "b": spark.range(4)})
    failing = spark.range(5).select(F.raise_error(F.lit("stopped half-way, made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped half-way"):
        pair.replace({"a": spark.range(9), "b": failing})
    assert (pair.read("a").count(), pair.read("b").count()) == (3, 4)
    pair.replace({"b": spark.range(7)})
    assert (pair.read("a").count(), pair.read("b").count()) == (3, 7)


def test_references(spark, out_dir):
    spark.createDataFrame([("x",), ("X",), ("gone",), ("gone",), (None,)], "name string").write.parquet(out_dir + "/uses.parquet")
    spark.createDataFrame([("x",), ("X",), (None,)], "key string").write.parquet(out_dir + "/keys.parquet")
    spark.createDataFrame([], "name string").write.parquet(out_dir + "/none.parquet")
    got = audits.reference_integrity_audit(spark, out_dir, {"uses": {"name": "keys.key"}, "none": {"name": "keys.key"}})
    assert {tuple(r) for r in got.collect()} == {("uses.name", 5, 1, 2, 1), ("none.name", 0, 0, 0, 0)}


RUN = "job string, run_no long, started_at timestamp_ntz, initial_metric long, final_metric long, outcome string"


def runs_of(spark, values):
    day = lambda d: dt.datetime(2026, 1, d, 8)
    return spark.createDataFrame([(job, n, day(d), first, final, None) for job, n, d, first, final in values], RUN)


def test_stalled_jobs_in_one_call_and_in_several(spark, out_dir):
    history = [("a", 1, 1, 0, 5), ("a", 2, 2, 5, 5), ("a", 2, 2, 5, 5), ("a", 3, 5, 5, None), ("a", 4, 7, 5, 9),
               ("b", 1, 2, 3, 3), ("b", 2, 2, 3, 2), ("b", 3, 5, 3, 3), ("c", 1, 7, 0, 1)]
    want = {(1, 1, 1, 0, 0), (2, 3, 2, 2, 2), (5, 2, 2, 2, 3), (7, 2, 3, 1, 3)}
    for parts in ([7], [1, 7], [2, 5, 7], [3, 4, 7]):
        got = set()
        for i, upto in enumerate(parts):
            root = f"{out_dir}/{len(parts)}-{parts[0]}-{i}"
            runs_of(spark, [r for r in history if r[2] <= upto]).write.parquet(root + "/job_runs.parquet")
            report = ledger.daily_stalled_jobs(spark, root, f"{out_dir}/state-{len(parts)}-{parts[0]}")
            got |= {(r[0].day, *r[1:]) for r in report.collect()}
        assert got == want


def test_run_with_a_repeated_number_counts(spark, out_dir):
    first = runs_of(spark, [("a", 1, 1, 3, 3)])
    first.write.parquet(out_dir + "/1/job_runs.parquet")
    first.union(runs_of(spark, [("a", 1, 2, 3, 3)])).write.parquet(out_dir + "/2/job_runs.parquet")
    for part in ("1", "2", "2"):
        got = ledger.job_progress_tracking(spark, f"{out_dir}/{part}", out_dir + "/state").first()
        assert tuple(got) == ("a", int(part), 1, int(part))


def test_events_sent_again_count_once(spark, out_dir):
    hour = NOON.replace(minute=0, second=0, microsecond=0)
    late = hour - dt.timedelta(days=90)
    drops = [[(1, "a", NOON), (1, "a", hour), (2, "a", NOON), (3, None, NOON), (4, "a", None)],
             [(1, "a", NOON), (5, "a", NOON), (1, "b", NOON), (6, "a", late), (3, None, NOON)], [(6, "a", late)]]
    sink = f"{out_dir}/sink"
    for i, drop in enumerate(drops):
        events(spark, drop).write.parquet(f"{out_dir}/inbox/drop-{i}")
        jobs.event_volume(spark, f"{out_dir}/inbox/drop-*", sink, f"{out_dir}/checkpoint")
    assert {tuple(r) for r in jobs.read_event_volume(spark, sink).collect()} == {
        (hour, "a", 3), (hour, None, 1), (hour, "b", 1), (late, "a", 1)}
