"""Small tables with ties, nulls and repeated rows, and the rows that each
operator or job must return for them, worked out by hand."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablekeep.operators import profile, rules
from tablekeep.operators.progress import running_progress
from tablekeep.plans import ledger, redaction
from tablekeep.schemas import TABLES
from tablekeep.sources.exports import parquet_export
from tablekeep.sources.tables import delete_range

from comparing import rows


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def table(spark, root, name, data):
    spark.createDataFrame(data, TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def values(df):
    return [r[0] for r in df.collect()]


def test_export_holds_only_the_chosen_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None), (1, "a", "x"), (None, "", "y")], "k int, v string, w string")
    path = str(tmp_path / "out")
    parquet_export(df, ["v", "k"], path)
    back = spark.read.parquet(path)
    assert back.columns == ["v", "k"]
    assert rows(back) == rows(spark.createDataFrame([("a", 1), ("a", 1), ("", None)], "v string, k int"))
    with pytest.raises(AnalysisException):
        parquet_export(df, ["v"], path)
    assert spark.read.parquet(path).count() == 3


def test_delete_range_is_inclusive_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "k int")
    assert rows(delete_range(df, "k", 2, 3)) == [(1,), (4,), (None,)]
    assert delete_range(df, "k", 3, 2).count() == 6


def test_require_text_measures_the_trimmed_value(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("abc",), ("  abc ",), ("abcd",), ("é€😀",)], "v string")
    assert sorted(values(rules.require_text(df, "v", 3))) == sorted(["abc", "  abc ", "é€😀"])


def test_filter_key_drops_undecided_rows(spark):
    df = spark.createDataFrame([("A", 1), ("a", 2), ("b", 3), (None, 4)], "v string, n int")
    assert sorted(values(rules.filter_key(df, F.lower("v"), "a").select("n"))) == [1, 2]


def test_pending_work_keeps_repeats_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, n int")
    done = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "k string")
    assert rows(profile.pending_work(df, done, "k")) == [("a", 1), ("a", 1), (None, 3)]


def test_resume_points_start_fresh_without_saved_progress(spark):
    groups = spark.createDataFrame([("a",), ("b",)], "group_code string")
    saved = spark.createDataFrame([("a", 3, 30, 28, 2, at(2), "processing", 7), ("z", 1, 1, 1, 0, at(1), "completed", 7)],
                                  TABLES["checkpoints"])
    assert rows(ledger.resume_points(groups, saved)) == [
        ("a", 3, 30, 28, 2, "processing", at(2)), ("b", 0, 0, 0, 0, "init", None)]


def test_group_counts_and_largest_groups(spark):
    df = spark.createDataFrame([("a",), ("A",), ("b",), ("B",), ("c",), (None,), (None,), (None,)], "v string")
    assert rows(profile.group_counts(df, F.lower("v"))) == [("a", 2), ("b", 2), ("c", 1), (None, 3)]
    ranked = [(1, None, 3), (2, "a", 2), (3, "b", 2), (4, "c", 1)]
    assert rows(profile.largest_groups(df, F.lower("v"))) == ranked
    assert rows(profile.largest_groups(df, F.lower("v"), 2)) == ranked[:2]


def test_export_totals_tell_a_null_partition_from_the_total(spark):
    df = spark.createDataFrame([("a", 5, 1), ("a", 5, 1), (None, 2, 0)], "p string, rows_written long, rows_rejected long")
    assert rows(profile.export_totals(df, "p")) == [("a", False, 2, 10, 2), (None, False, 1, 2, 0), (None, True, 3, 12, 2)]


def test_running_progress_completes_on_the_last_batch(spark):
    df = spark.createDataFrame([("a", 2, 5), ("a", 1, 10), ("a", 4, 0), ("b", 1, 7)], "g string, n int, r long")
    assert rows(running_progress(df, ["g"], "n", "r")) == [
        ("a", 1, 10, 10, "processing"), ("a", 2, 5, 15, "processing"), ("a", 4, 0, 15, "completed"), ("b", 1, 7, 7, "completed")]


def test_union_batches_by_name_keeps_repeats(spark):
    one = spark.createDataFrame([(1, "a"), (None, None)], "k int, v string")
    two = spark.createDataFrame([("a", 1)], "v string, k int")
    assert rows(profile.union_batches([one, two, one])) == [(1, "a")] * 3 + [(None, None)] * 2


def test_distinct_keys_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("b",), ("é",), (None,), ("",)], "v string")
    assert values(profile.distinct_keys(df, ["v"])) == [None, "", "B", "a", "b", "é"]


def test_stamp_batch_changes_label_after_each_full_batch(spark):
    df = spark.createDataFrame([(1,), (100,), (101,), (None,)], "n long")
    got = profile.stamp_batch(df, "load", "2026-03-04 05:06:07", "n", 100)
    assert rows(got) == [(n, "load", "2026-03-04T05:06:07+00:00", label) for n, label in
                         [(1, "batch_00001"), (100, "batch_00001"), (101, "batch_00002"), (None, None)]]


@pytest.fixture()
def logs(spark, tmp_path):
    """Two runs: run 1 wrote partition a twice for one file and completed it,
    and left b unfinished; run 2 completed a, and has a checkpoint without files."""
    root = str(tmp_path)
    table(spark, root, "export_batches", [
        (1, "a", 1, "a/1", 10, 0, 100, at(1)), (1, "a", 1, "a/1", 8, 2, 80, at(2)), (1, "a", 2, "a/2", 5, 0, 50, at(2)),
        (1, "b", 1, "b/1", 4, 0, 40, at(1)), (1, "b", 1, "b/1", 4, 0, 40, at(1)),
        (2, "a", 1, "a/9", 3, 0, None, at(3))])
    table(spark, root, "checkpoints", [
        ("a", 1, 10, 8, 2, at(1), "processing", 1), ("a", 2, 15, 13, 2, at(2), "completed", 1),
        ("b", 2, 9, 9, 0, at(1), "completed", 1), ("b", 1, 4, 4, 0, at(2), "processing", 1),
        ("b", 1, 4, 4, 0, at(2), "processing", 1), ("b", 7, 70, 70, 0, None, "completed", 1),
        ("a", 1, 3, 3, 0, at(3), "completed", 2), ("c", 0, 0, 0, 0, at(3), "init", 2)])
    return root


def test_retried_batches_keep_the_last_write(spark, logs):
    got = ledger.retried_batch_resolution(spark, logs).select("file_path", "rows_written", "size_bytes", "retries")
    assert rows(got) == [("a/1", 8, 80, 1), ("a/2", 5, 50, 0), ("a/9", 3, None, 0), ("b/1", 4, 40, 1)]


def test_reconciliation_compares_logged_rows_with_the_last_checkpoint(spark, logs):
    assert rows(ledger.export_reconciliation(spark, logs)) == [
        (1, "a", 2, 13, 13, 2, True), (1, "b", 1, 4, 4, 1, True),
        (2, "a", 1, 3, 3, 1, True), (2, "c", 0, 0, 0, 0, True)]


def test_run_completion_needs_every_partition(spark, logs):
    assert rows(ledger.run_completion_check(spark, logs)) == [(1, 2, 1, False), (2, 1, 1, True)]


def test_regressions_ignore_repeats_and_writes_without_time(spark, logs):
    assert rows(ledger.checkpoint_regression_audit(spark, logs)) == [(1, "b", at(2), 1, 2, 4, 9)]


def test_run_state_summary(spark, logs):
    table(spark, logs, "source_files", [(1, "x", 1, at(1), at(1)), (2, "y", 1, at(1), at(1)), (2, "y", 1, at(1), at(1))])
    table(spark, logs, "intake_rows", [
        (1, 1, "o", " K:g", None, None, None), (1, 2, "o", "k:G ", None, None, None), (9, 1, "o", "other", None, None, None),
        (None, 1, "o", None, None, None, None), (9, 2, "o", "  ", None, None, None)])
    assert rows(ledger.run_state_summary(spark, logs)) == [(3, 2, 5, 2, 1)]


def test_pages_and_turns_leave_no_address(spark, tmp_path):
    # made-up addresses for the test
    root = str(tmp_path)
    table(spark, root, "conversations", [(1, 1, "user", "write to ann@mail.test, or bo.b@x.mail.test"), (1, 2, "assistant", None),
                                         (1, 2, "user", "at @ noon"), (2, 1, None, "")])
    table(spark, root, "pages", [(1, "http://x.test/?to=ann@mail.test", '<a href="mailto:ann@mail.test">Ann</a>'), (2, None, None)])
    assert rows(redaction.conversation_address_redaction(spark, root)) == [
        (1, 1, "user", "write to [EMAIL], or [EMAIL]"), (1, 2, "assistant", None), (1, 2, "user", "at @ noon"), (2, 1, None, "")]
    assert rows(redaction.conversation_exposure_audit(spark, root)) == [("assistant", 1, 0, 0), ("user", 2, 1, 2), (None, 1, 0, 0)]
    assert rows(redaction.page_address_redaction(spark, root)) == [
        (1, "http://x.test/?to=[EMAIL]", '<a href="mailto:[EMAIL]">Ann</a>'), (2, None, None)]
