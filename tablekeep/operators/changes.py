"""What changed between two versions of a table, and applying it to the old one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which `new` has more or fewer copies than `old`, and how many
    more (`copies`, below zero for fewer). Nulls equal each other. Equal rows
    are added up before the shuffle, so repeated rows cost little."""
    return old.withColumn("copies", F.lit(-1)).unionByName(new.withColumn("copies", F.lit(1))).groupBy(*old.columns).agg(
        F.sum("copies").alias("copies")).filter("copies <> 0")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after the changes that `row_changes` found."""
    copies = table.withColumn("copies", F.lit(1).cast("long")).unionByName(changes).groupBy(*table.columns).agg(F.sum("copies").alias("copies"))
    return copies.filter("copies > 0").withColumn("copies", F.explode(F.expr("sequence(1, copies)"))).select(*table.columns)
