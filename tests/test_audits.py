"""Audit jobs on small tables built here, with the odd rows the given tables
lack: relistings that change, null sizes and times, unlisted loads."""

import datetime as dt

from tablekeep.plans.audits import file_load_summary, listing_change_log, quarantine_report
from tablekeep.schemas import TABLES

from comparing import rows


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _write(spark, root, name, data):
    spark.createDataFrame(data, TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def _listing(spark, root):
    cols = TABLES["source_files"].fieldNames()
    base = dict(zip(cols, [None] * len(cols)))

    def f(file_id, path, size, modified, listed):
        r = dict(base, file_id=file_id, path=path, size_bytes=size, modified_at=modified, listed_at=listed)
        return tuple(r[c] for c in cols)
    _write(spark, root, "source_files", [
        f(1, "a.txt", 10, _t(1), _t(2)),
        f(2, "a.txt", 10, _t(1), _t(3)),        # same listing again: no change
        f(3, "a.txt", 12, _t(1), _t(4)),        # size changed
        f(4, "a.txt", None, _t(5), _t(6)),      # size to null and time changed
        f(5, "a.txt", None, _t(5), _t(6)),      # same listed_at: ordered by file_id, no change
        f(6, "b.txt", 7, _t(1), _t(2)),         # listed once
        f(7, "c.txt", 7, None, _t(2)),
        f(8, "c.txt", 7, _t(1), _t(3)),         # modified_at from null
    ])


def test_listing_change_log_consecutive_changes(spark, out_dir):
    _listing(spark, out_dir)
    got = rows(listing_change_log(spark, out_dir).select("path", "prev_file_id", "file_id", "change"))
    assert got == [("a.txt", 2, 3, "size"), ("a.txt", 3, 4, "both"), ("c.txt", 7, 8, "modified")]


def _intake(spark, root):
    cols = TABLES["intake_rows"].fieldNames()

    def r(file_id, line_no, loaded_at):
        v = dict(zip(cols, [None] * len(cols)), file_id=file_id, line_no=line_no, origin="x",
                 entry="a1:g", loaded_at=loaded_at)
        return tuple(v[c] for c in cols)
    _write(spark, root, "intake_rows", [
        r(1, 1, "2026-03-04T12:00:00+00:00"), r(1, 1, "2026-03-04T12:00:00+00:00"),
        r(1, 2, "2026-03-05 01:02:03"), r(1, 3, " "), r(1, 4, "2026-13-45T99:00:00"),
        r(9, 1, "2026-03-06T00:00:00.5+00:00"),  # a file the listing does not hold
    ])


def test_file_load_summary_listed_unlisted_and_empty(spark, out_dir):
    _listing(spark, out_dir)
    _intake(spark, out_dir)
    got = {r.file_id: r for r in file_load_summary(spark, out_dir).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    one = got[1]
    assert (one.listed, one.rows, one.lines, one.bad_times) == (True, 5, 4, 2)
    assert (one.first_loaded, one.last_loaded) == (dt.datetime(2026, 3, 4, 12), dt.datetime(2026, 3, 5, 1, 2, 3))
    assert (got[9].listed, got[9].path, got[9].rows, got[9].lines) == (False, None, 1, 1)
    assert (got[6].rows, got[6].lines, got[6].bad_times, got[6].first_loaded) == (0, 0, 0, None)


def test_quarantine_report_counts_each_reason(spark, out_dir):
    _intake(spark, out_dir)
    cols = TABLES["checkpoints"].fieldNames()

    def c(status, updated, seen, written, rejected):
        v = dict(partition_key="g", run_id=1, last_batch=1, rows_seen=seen, rows_written=written,
                 rows_rejected=rejected, updated_at=updated, status=status)
        return tuple(v[k] for k in cols)
    _write(spark, out_dir, "checkpoints", [
        c("completed", _t(1), 3, 2, 1), c("Completed", _t(1), 3, 2, 1), c(None, _t(1), 3, 2, 1),
        c("processing", None, 3, 2, 1), c("processing", _t(1), 3, 2, 0)])
    got = rows(quarantine_report(spark, out_dir))
    assert got == [("checkpoint", "g", "bad_status", 2), ("checkpoint", "g", "no_time", 1),
                   ("checkpoint", "g", "unbalanced", 1), ("load_time", "1", "missing", 1),
                   ("load_time", "1", "unparsable", 1)]


def test_entry_provenance_first_sighting(spark, out_dir):
    from tablekeep.plans.intake import entry_provenance
    cols = TABLES["intake_rows"].fieldNames()

    def r(file_id, line_no, entry, loaded_at):
        v = dict(zip(cols, [None] * len(cols)), file_id=file_id, line_no=line_no, origin="x",
                 entry=entry, loaded_at=loaded_at)
        return tuple(v[c] for c in cols)
    _write(spark, out_dir, "intake_rows", [
        r(5, 1, "Ab1:g", "not-a-time"),                   # no time: never first while one parses
        r(9, 3, " ab1:G ", "2026-03-05 00:00:00"),
        r(7, 2, "ab1:g", "2026-03-05T00:00:00+00:00"),    # same time, smaller file wins
        r(7, 2, "ab1:g", "2026-03-05T00:00:00+00:00"),
        r(3, 1, "cd2:g", None),                           # only rows without a time
        r(2, 8, "cd2:g", ""),
        r(1, 1, None, "2026-03-01 00:00:00"),             # no key: not counted
    ])
    got = {r.entry: tuple(r)[1:] for r in entry_provenance(spark, out_dir).collect()}
    assert got == {"ab1:g": (4, 3, 7, 2, dt.datetime(2026, 3, 5)),
                   "cd2:g": (2, 2, 2, 8, None)}
