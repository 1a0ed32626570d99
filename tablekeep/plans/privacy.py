"""Releasing texts without personal data, counting what they expose, and
telling people in a thread apart without naming them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.redact import ADDRESS_PATTERN, PRIVATE_PATTERNS, find_private, mask_one_kind, mask_private, secret_digest
from tablekeep.operators.numbering import ordered_positions
from tablekeep.plans.common import conversations, documents, intake, pages
from tablekeep.session import run_folder


def _texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text of documents, conversations and web pages, as it stands."""
    parts = [(documents, "doc_id", "text", F.lit(None)), (conversations, "conv_id", "text", F.col("turn")), (pages, "page_id", "html", F.lit(None))]
    return reduce(DataFrame.unionByName, [table(spark, root).select(
        F.lit(table.__name__).alias("table_name"), F.col(key).cast("long").alias("row_id"), turn.cast("long").alias("turn"),
        F.col(text).alias("text")) for table, key, text, turn in parts])


def masked_text_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All documents, conversations and web pages with personal data masked,
    written as a table under `out` and read back.

    Masked texts are masked once more as they are written, to check that nothing
    is left; if that changes any of them, the release must not be used and the job fails."""
    out = out or run_folder(spark, "masked_text_release")
    check = Observation()
    release = _texts(spark, root).select("table_name", "row_id", "turn", mask_private("text").alias("text_masked"))
    release.observe(check, F.count_if(mask_private("text_masked") != F.col("text_masked")).alias("left")).write.parquet(out)
    if left := check.get["left"]:
        raise RuntimeError(f"{left} texts in {out} still hold personal data")
    return spark.read.parquet(out)


def personal_data_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and kind of personal data: matches, rows with one, and
    different values. Matches are turned into keyed digests where they are
    found, and copies are added up before the shuffle."""
    found = _texts(spark, root).select("table_name", F.col("text").alias("left"))
    for kind in PRIVATE_PATTERNS:
        found = found.withColumn(kind, find_private(kind, F.col("left"))).withColumn("left", mask_one_kind(kind, F.col("left")))

    def listed(kind: str) -> Column:
        return F.transform(F.coalesce(kind, F.array().cast("array<string>")), lambda value, i: F.struct(
            F.lit(kind).alias("kind"), value.alias("value"), (i == 0).alias("first")))
    matches = found.select("table_name", F.inline(F.flatten(F.array(*map(listed, PRIVATE_PATTERNS)))))
    values = matches.select("table_name", "kind", "first", secret_digest()("value").alias("digest")).groupBy("table_name", "kind", "digest").agg(
        F.count("*").alias("matches"), F.count_if("first").alias("rows_affected"))
    counts = values.groupBy("table_name", "kind").agg(
        F.sum("matches").alias("matches"), F.sum("rows_affected").alias("rows_affected"), F.count("*").alias("distinct_values"))
    every = spark.createDataFrame([(t.__name__, k) for t in (documents, conversations, pages) for k in PRIVATE_PATTERNS],
                                  "table_name string, kind string")
    return every.join(counts, ["table_name", "kind"], "left").fillna(0)


def number_addresses(rows: DataFrame) -> DataFrame:
    """Texts with each mail address replaced by [EMAIL_n], n numbering the
    different addresses of a thread by first appearance.

    `rows` has `table_name`, `thread_id`, `position` and `text`. Addresses are
    known by keyed digests from the start, and the pieces of text between them
    travel without them. A thread may spread over many tasks, with any number
    of addresses; its rows are read in order of position (null last), then text."""
    digest = secret_digest()
    thread = ["table_name", "thread_id"]
    addresses = F.regexp_extract_all("text", F.lit(ADDRESS_PATTERN), F.lit(0))
    known = rows.filter(F.col("text").rlike(ADDRESS_PATTERN))
    seen = known.select(*thread, "position", "text", F.posexplode(addresses).alias("place", "address"))
    order = ["late", "position", "text", "place"]
    firsts = seen.select(*thread, digest(F.lower("address")).alias("digest"), F.struct(
        F.col("position").isNull().alias("late"), "position", "text", "place").alias("at")).groupBy(*thread, "digest").agg(F.min("at").alias("at"))
    # Only digests and numbers are kept in the checkpoint; the texts serve the sort.
    numbers = ordered_positions(firsts, thread, [F.col(f"at.{c}") for c in order], "n", keep=["digest"]).toDF("name", "thread", "known", "n")

    pieces = known.withColumn("row", F.monotonically_increasing_id()).select(
        *thread, "position", "row", F.posexplode(F.arrays_zip(F.split("text", ADDRESS_PATTERN, -1).alias("before"), addresses.alias("address"))))
    pieces = pieces.select(*thread, "position", "row", "pos", "col.before", digest(F.coalesce(F.lower("col.address"), F.lit(""))).alias("digest"))
    same = F.col("table_name").eqNullSafe(F.col("name")) & F.col("thread_id").eqNullSafe(F.col("thread")) & (F.col("digest") == F.col("known"))
    numbered = pieces.join(numbers, same, "left").select(*thread, "position", "row", F.struct(
        "pos", F.concat("before", F.coalesce(F.concat(F.lit("[EMAIL_"), "n", F.lit("]")), F.lit(""))).alias("text")).alias("piece"))
    masked = numbered.groupBy(*thread, "position", "row").agg(F.sort_array(F.collect_list("piece"))["text"].alias("texts")).select(
        *thread, "position", F.array_join("texts", "").alias("text_masked"))
    others = rows.filter(~F.coalesce(F.col("text").rlike(ADDRESS_PATTERN), F.lit(False)))
    return masked.union(others.select(*thread, "position", F.col("text").alias("text_masked")))


def thread_pseudonymization(spark: SparkSession, root: str) -> DataFrame:
    """Conversations and the notes of each source file with numbered tokens for
    mail addresses, so that readers can tell people in a thread apart."""
    parts = [(conversations, "conversations", "conv_id", "turn", "text"), (intake, "intake_rows", "file_id", "line_no", "notes")]
    return number_addresses(reduce(DataFrame.union, [read(spark, root).select(
        F.lit(name).alias("table_name"), F.col(thread).cast("long").alias("thread_id"), F.col(position).cast("long").alias("position"),
        F.col(text).alias("text")) for read, name, thread, position, text in parts]))
