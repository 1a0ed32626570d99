"""Exact deduplication: texts are grouped by a 128-bit content hash, compared
byte by byte within a group, and the row with the smallest id stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, spaced, text_of


def single_spaced(column: str) -> Column:
    """Runs of spaces become one; most texts have none and pass unchanged."""
    c = F.col(column)
    return F.when(F.contains(c, F.lit("  ")), F.regexp_replace(c, " +", " ")).otherwise(c)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: its id, `keep_id` (smallest id among equal texts,
    nulls last), `group_size`, `kept` and `text_sha256`.

    The grouping keys are the content hash and the text itself, so two texts
    that share a hash still form two groups. Copies are combined before the
    shuffle: however many there are, each task sends one. Rows find their
    group again by content hash and SHA-256, without moving their text.
    Texts are equal when they agree after each run of white space becomes one
    space; null counts as empty. Of rows that repeat the smallest id, each is
    marked as kept."""
    norm = docs.select(F.col(id_col).alias("id"), spaced(text_of(text)).alias("t")).select(
        "id", single_spaced("t").alias("norm"))
    groups = norm.groupBy(content_hash(F.col("norm")).alias("h"), "norm").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("h", F.unhex(F.sha2("norm", 256)).alias("sha"), "keep_id", "group_size")
    rows = norm.select("id", content_hash(F.col("norm")).alias("h"), F.unhex(F.sha2("norm", 256)).alias("sha"))
    return rows.join(groups, ["h", "sha"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return duplicate_groups(documents(spark, root))


def first_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies, with their own columns only. Rows
    are compared and counted by their text alone; a repeated id stays repeated."""
    kept = duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


DOCUMENT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
WINDOW same AS (PARTITION BY t)
"""
