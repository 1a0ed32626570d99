"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tablekeep.functions.redact import count_addresses, redact_addresses
from tablekeep.functions.times import parse_utc_text


def one_col(spark, values, fn, t="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {t}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_times(spark):
    vals = ["2026-03-04T12:33:10.123456+00:00", "2026-03-04 12:33:10", "2026-03-04T12:33:10+00:00",
            "2026-03-04T12:33:10.5+00:00", "not-a-time", "2026-13-45T99:00:00", "yesterday", "",
            None, "2026-02-30 01:00:00", "2026-03-04 12:33:60", "2026-03-04T12:33:10+01:00"]
    got = one_col(spark, vals, parse_utc_text)
    assert got[:4] == [dt.datetime(2026, 3, 4, 12, 33, 10, 123456), dt.datetime(2026, 3, 4, 12, 33, 10),
                       dt.datetime(2026, 3, 4, 12, 33, 10), dt.datetime(2026, 3, 4, 12, 33, 10, 500000)]
    assert got[4:] == [None] * 8


def test_redaction(spark):
    # made-up addresses for the test
    vals = ["write to a@example.com.", "x@y.org and z_1+t@mail.example.net", None, "no address", "@example.com"]
    red = one_col(spark, vals, redact_addresses)
    assert red == ["write to [EMAIL].", "[EMAIL] and [EMAIL]", None, "no address", "@example.com"]
    assert one_col(spark, vals, count_addresses) == [1, 2, 0, 0, 0]
    assert one_col(spark, red, count_addresses) == [0, 0, 0, 0, 0]
    assert one_col(spark, red, redact_addresses) == red


def test_load_time_parse_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-04T12:33:10.5+00:00",), ("2026-03-08 02:30:00",)], "t string")
        got = [r.p for r in df.select(parse_utc_text("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 02:30 on 2026-03-08 does not exist in that zone; a UTC text keeps it
    assert got == [dt.datetime(2026, 3, 4, 12, 33, 10, 500000), dt.datetime(2026, 3, 8, 2, 30)]


def test_load_time_with_trailing_newline_is_bad(spark):
    from tablekeep.functions.times import parse_utc_text
    df = spark.createDataFrame([("2026-03-04 12:33:10\n",), ("2026-03-04T12:33:10+00:00\n",), ("2026-03-04 12:33:10",)], "t string")
    assert [r[0] is None for r in df.select(parse_utc_text("t")).collect()] == [True, True, False]
