"""Audit how quality filters interact: what each removes in every order.

Which filters a document fails does not depend on their order. So documents are
counted once per combination of failed filters (a mask), and only these few
counts are taken through all orders, in SQL folds over an array of the orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import WORD_GAP, documents, stored

#: Filters and when a text fails them. E, which stands for a text that another
#: row has too, is set from the whole table.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": r"text rlike '[#$%&*|]'",
}
COPY = "E"
ORDERS = ["".join(p) for p in permutations([*FILTERS, COPY])]
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(df: DataFrame) -> DataFrame:
    """The columns of ``df`` but its ``text``, the text's digest and ``mask``,
    the letters of the filters it fails by itself."""
    others = [c for c in df.columns if c != "text"]
    words = F.transform(F.array_remove(F.split("text", WORD_GAP), ""), lambda w: F.xxhash64(w))
    figures = df.select(
        *others, "text", F.md5("text").alias("digest"), F.length("text").alias("n_chars"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"), words.alias("words"))
    counted = figures.select("*", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
    return counted.select(*others, "digest", F.concat(*[
        F.when(F.expr(fails), f).otherwise("") for f, fails in FILTERS.items()]).alias("mask"))


def count_masks(rows: DataFrame) -> DataFrame:
    """Documents per ``part``, ``mask``, ``good`` and ``toxic``.

    Of rows with the same text, the one with the smallest id passes the copy
    filter. It is found by one minimum per text, so a text that a third of all
    rows share needs no join and no task of its own."""
    cell = ["part", "mask", "good", "toxic"]
    every = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    first = rows.groupBy("digest").agg(F.min(F.struct("rank", *cell)).alias("first")).select("first.*")
    first = first.groupBy(*cell).agg(F.count("*").alias("n"))
    copies = F.concat("mask", F.lit(COPY)).alias("mask")
    changes = (first.select(*cell, "n")
               .unionByName(first.select("part", copies, "good", "toxic", (-F.col("n")).alias("n")))
               .unionByName(every.select("part", copies, "good", "toxic", "n")))
    return changes.groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0")


def _fold(cell: Column, order: Column) -> Column:
    """What happens to the documents of one cell at each step of one order."""
    n = cell["n"]
    failed = F.length(cell["mask"])

    def step(past: Column, k: Column) -> Column:
        fails = F.contains(cell["mask"], F.substring(order, k, F.lit(1)))
        out = fails & ~past["gone"]
        here = F.struct(
            F.when(past["gone"] | fails, 0).otherwise(n).alias("kept"),
            F.when(out, n).otherwise(0).alias("removed"),
            F.when(fails & past["gone"], n).otherwise(0).alias("redundant"),
            F.when(fails & (failed == 1), n).otherwise(0).alias("unique_fails"),
            F.when(out & cell["good"], n).otherwise(0).alias("good_lost"),
            F.when(out & cell["toxic"], n).otherwise(0).alias("toxic_lost"))
        return F.struct((past["gone"] | fails).alias("gone"), F.concat(past["steps"], F.array(here)).alias("steps"))

    none = F.array().cast("array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>")
    start = F.struct(F.lit(False).alias("gone"), none.alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, step, lambda past: past["steps"])


def audit(cells: DataFrame) -> DataFrame:
    """One row per part, order and step. The masks of a part, a few dozen at
    most, are gathered, folded across all orders and added up place by place."""
    orders = F.array(*map(F.lit, ORDERS))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))
    zero = F.struct(*[F.lit(0).cast("long").alias(m) for m in MEASURES])
    steps = len(ORDERS[0])
    sums = F.aggregate(
        "cells", F.array_repeat(zero, len(ORDERS) * steps),
        lambda total, cell: F.zip_with(
            total, F.flatten(F.transform(orders, lambda order: _fold(cell, order))),
            lambda a, b: F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])))
    rows = parts.select("part", F.posexplode(sums).alias("at", "sums")).select(
        "part", F.get(orders, F.floor(F.col("at") / steps).cast("int")).alias("filter_order"),
        (F.col("at") % steps + 1).cast("int").alias("step"), "sums.*")
    rows = rows.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    total = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(total, ["part", "filter"]).select(
        "part", "filter_order", "step", "filter", *MEASURES, "shapley")


def filter_interactions(df: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Apply ``FILTERS`` and the copy filter to all rows in every order.

    One row per value of ``part_col`` (null: empty text), order and step, with
    the documents kept so far, removed here, failing but removed earlier
    (``redundant``) and failing this filter alone, the good and toxic ones
    (``labels``) removed here, and ``shapley``, what the filter removes summed
    over all orders. A null text is empty. Of rows with equal text all but one
    are copies: the smallest id stays; null ids come last; of equal ids one
    stays. Rows without a label count as neither good nor toxic; of several
    labels for one id the greatest counts. An empty table gives no row.
    """
    rows = df.select(
        df[id_col].cast("long").alias("doc_id"), F.coalesce(df[part_col].cast("string"), F.lit("")).alias("part"),
        F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    marks = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    marked = failed_filters(rows).join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("rank"), "part", "digest", "mask",
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    return audit(count_masks(stored(marked, "filter-masks")))


def document_filter_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """How the filters interact on the documents of each language."""
    labels = spark.read.parquet(f"{tables_root.rstrip('/')}/labels.parquet")
    return filter_interactions(documents(spark, tables_root), labels)
