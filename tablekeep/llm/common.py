"""What the text operators share: the document table, the definition of a
word (a run of anything but ASCII white space), and tables written to the cluster's shared folder between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.session import run_folder

def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def spaced(text: Column) -> Column:
    """The text with every white-space character turned into the plain space."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array. Splitting at one fixed
    character needs no regular expression."""
    return F.array_remove(F.split(spaced(text), " "), "")


def without(text: Column, characters: str) -> Column:
    """The text with each of the listed characters removed."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows written once as Parquet in the shared work folder and read
    back: cuts the lineage, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
