"""Masking and counting of mail addresses in notes, documents, conversations
and web pages. Outputs hold masked text or counts only; no matched address is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.redact import ADDRESS_PATTERN, exposure_counts, redact_addresses
from tablekeep.operators.dedup import survivor_report
from tablekeep.operators.keys import with_key
from tablekeep.plans.common import KEYED_INTAKE_SQL, conversations, documents, intake, pages


def notes_address_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Intake notes with every address replaced by [EMAIL]."""
    return intake(spark, root).select("file_id", "line_no",
                                      redact_addresses("notes").alias("notes_redacted"))


NOTES_ADDRESS_REDACTION_SQL = f"""SELECT file_id, line_no,
  regexp_replace(notes, '{ADDRESS_PATTERN}', '[EMAIL]', 'g') AS notes_redacted FROM intake_rows"""


def address_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per group: rows, rows whose notes hold an address, and addresses."""
    df = with_key(intake(spark, root)).withColumnRenamed("_group", "group_code")
    return exposure_counts(df, "notes", ["group_code"]).select(
        "group_code", F.col("rows").cast("bigint"), F.col("rows_affected").cast("bigint"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))


ADDRESS_EXPOSURE_AUDIT_SQL = f"""WITH {KEYED_INTAKE_SQL},
m AS (SELECT grp, coalesce(len(regexp_extract_all(notes, '{ADDRESS_PATTERN}')), 0) AS n FROM modeled)
SELECT grp AS group_code, count(*)::BIGINT AS rows, count(*) FILTER (WHERE n > 0)::BIGINT AS rows_affected,
  sum(n)::BIGINT AS matches FROM m GROUP BY grp"""


def document_address_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Document text with every address replaced by [EMAIL]."""
    return documents(spark, root).select("doc_id", redact_addresses("text").alias("text_redacted"))


DOCUMENT_ADDRESS_REDACTION_SQL = f"""SELECT doc_id,
  regexp_replace(text, '{ADDRESS_PATTERN}', '[EMAIL]', 'g') AS text_redacted FROM documents"""


def document_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source: documents, documents holding an address, and addresses."""
    out = exposure_counts(documents(spark, root), "text", ["source"], rows_name="documents")
    return out.select("source", F.col("documents").cast("bigint"), F.col("rows_affected").cast("bigint"),
                      F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))


DOCUMENT_EXPOSURE_AUDIT_SQL = f"""WITH m AS (SELECT source,
  coalesce(len(regexp_extract_all(text, '{ADDRESS_PATTERN}')), 0) AS n FROM documents)
SELECT source, count(*)::BIGINT AS documents, count(*) FILTER (WHERE n > 0)::BIGINT AS rows_affected,
  sum(n)::BIGINT AS matches FROM m GROUP BY source"""


def conversation_address_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Every turn with each address in its text replaced by [EMAIL]."""
    return conversations(spark, root).select("conv_id", "turn", "role", redact_addresses("text").alias("text_redacted"))


CONVERSATION_ADDRESS_REDACTION_SQL = f"""SELECT conv_id, turn, role,
  regexp_replace(text, '{ADDRESS_PATTERN}', '[EMAIL]', 'g') AS text_redacted FROM conversations"""


def conversation_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per role: turns, turns holding an address, and addresses."""
    return exposure_counts(conversations(spark, root), "text", ["role"], rows_name="turns")


CONVERSATION_EXPOSURE_AUDIT_SQL = f"""WITH m AS (SELECT role,
  coalesce(len(regexp_extract_all(text, '{ADDRESS_PATTERN}')), 0) AS n FROM conversations)
SELECT role, count(*)::BIGINT AS turns, count(*) FILTER (WHERE n > 0)::BIGINT AS rows_affected,
  sum(n)::BIGINT AS matches FROM m GROUP BY role"""


def page_address_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Every web page with each address in its address line and markup
    replaced by [EMAIL], those in mail links included."""
    return pages(spark, root).select("page_id", redact_addresses("url").alias("url_redacted"),
                                     redact_addresses("html").alias("html_redacted"))


PAGE_ADDRESS_REDACTION_SQL = f"""SELECT page_id, regexp_replace(url, '{ADDRESS_PATTERN}', '[EMAIL]', 'g') AS url_redacted,
  regexp_replace(html, '{ADDRESS_PATTERN}', '[EMAIL]', 'g') AS html_redacted FROM pages"""


def document_duplicate_report(spark: SparkSession, root: str, max_chars: int = 20_000) -> DataFrame:
    """Per language: kept documents, survivors after keeping the smallest
    doc_id per normalized text, and rows removed.

    Texts are grouped by a SHA-256 digest of the key and its length rather
    than the text itself, so the shuffle moves 40 bytes per document
    instead of its whole text.
    """
    docs = documents(spark, root)
    trimmed = F.trim(F.col("text"))
    kept = docs.filter(F.col("text").isNotNull() & F.length(trimmed).between(1, max_chars))
    key = F.lower(trimmed)
    keyed = kept.select("doc_id", "lang", F.sha2(key, 256).alias("_h"), F.length(key).alias("_l"))
    keyed = keyed.withColumn("_key", F.struct("_h", "_l")).drop("_h", "_l")
    out = survivor_report(keyed, "_key", "lang", "doc_id")
    return out.select("lang", "rows_before", "rows_after", "rows_removed")


DOCUMENT_DUPLICATE_REPORT_SQL = """WITH k AS (SELECT doc_id, lang, lower(trim(text, ' ')) AS key FROM documents
  WHERE text IS NOT NULL AND length(trim(text, ' ')) BETWEEN 1 AND 20000),
s AS (SELECT key, arg_min(lang, doc_id) AS lang FROM k GROUP BY key),
b AS (SELECT lang, count(*) AS n FROM k GROUP BY lang),
a AS (SELECT lang, count(*) AS n FROM s GROUP BY lang)
SELECT b.lang, b.n::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after,
  (b.n - coalesce(a.n, 0))::BIGINT AS rows_removed FROM b LEFT JOIN a ON a.lang IS NOT DISTINCT FROM b.lang"""
