"""Listing of files in a folder from file metadata only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.text import basename, extension


def file_manifest(spark: SparkSession, folder: str, extensions: Sequence[str],
                  max_bytes: int) -> DataFrame:
    """Non-empty files under ``folder`` with a listed extension and at most
    max_bytes: path, extension, size_bytes, modified_at.

    Uses the binaryFile source without its content column, so Spark lists
    the files and reads no bytes of them.
    """
    exts = [e.lower().lstrip(".") for e in extensions]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at")))
    return (files.withColumn("extension", extension(basename("path")))
            .filter((F.col("size_bytes") > 0) & (F.col("size_bytes") <= max_bytes)
                    & F.col("extension").isin(exts))
            .select("path", "extension", "size_bytes", "modified_at"))
