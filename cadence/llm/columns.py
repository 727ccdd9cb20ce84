"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_dir

#: White space between words: the blank and the control characters 9 to 13.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Stands for a null id where rows are compared; below every real id.
NO_ID = -2 ** 63


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which Spark then evaluates once per row
    however often ``body`` names it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` long and ``text`` string, so
    that no other column is read or can clash; a null text is empty."""
    return df.select(df[id_col].cast("long").alias("doc_id"),
                     F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))


def documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ``documents`` table under ``tables_root``."""
    return spark.read.parquet(f"{tables_root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps
    start from files that outlive any executor."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
