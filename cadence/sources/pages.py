"""Landed tracker search responses: decode, de-duplicate and flatten.

Each ``search_pages`` row holds one JSON response body. Bodies are decoded
against a fixed schema (never inferred), copies of a page landed twice are
dropped by a hash of their content, and every element of a decoded page's
``issues`` array becomes an issue row whose arrival order is
``start_at + position``. Bodies that do not decode are set aside with their
page coordinates so they can be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas

PAGE_KEY = ["extract_id", "start_at", "fetched_at", "body_hash"]

ISSUE_COLUMNS = ["project_key", "extract_id", "issue_key", "issue_id", "source_ordinal",
                 "fields", "fetched_at"]


def decode(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the decoded body, null when it does not decode),
    ``decoded`` and ``body_hash``. Text after the JSON document makes a body
    undecodable: as an array's first element it must leave the second in place."""
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    doc = F.when(alone, F.from_json("body", schemas.SEARCH_BODY, {"mode": "PERMISSIVE"}))
    return (pages.withColumn("doc", doc)
            .withColumn("decoded", F.col("doc").isNotNull() & F.col("doc.issues").isNotNull())
            .withColumn("body_hash", F.sha2("body", 256)))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages with copies landed twice counted once."""
    return decode(pages).dropDuplicates(PAGE_KEY)


def flatten(decoded_pages: DataFrame) -> DataFrame:
    """One issue row per element of each decoded page's issues array."""
    good = decoded_pages.where("decoded")
    return (good.select("project_key", "extract_id", "start_at", "fetched_at",
                        F.posexplode("doc.issues").alias("pos", "issue"))
            .select("project_key", "extract_id",
                    F.col("issue.key").alias("issue_key"), F.col("issue.id").alias("issue_id"),
                    (F.col("start_at") + F.col("pos")).alias("source_ordinal"),
                    F.col("issue.fields").alias("fields"), "fetched_at"))


def rejects(decoded_pages: DataFrame) -> DataFrame:
    """Pages whose body does not decode, with their coordinates."""
    return decoded_pages.where(~F.col("decoded")).select(
        "project_key", "extract_id", "start_at", "fetched_at", "body")


def ingest(pages: DataFrame) -> DataFrame:
    """Issue rows from landed pages (no writes)."""
    return flatten(distinct_pages(pages)).select(*ISSUE_COLUMNS)


def read_ingested(spark: SparkSession, pages: DataFrame, location: str) -> DataFrame:
    """The written issue table with the types it was written with: project
    ``007`` stays text, and no decodable page means no rows."""
    return spark.read.schema(ingest(pages).schema).parquet(location).select(*ISSUE_COLUMNS)


def write_ingest(pages: DataFrame, issues_location: str, quarantine_location: str) -> None:
    """Write the issue table partitioned by project, and the undecodable
    pages to a quarantine table."""
    d = distinct_pages(pages)
    (flatten(d).select(*ISSUE_COLUMNS).write.mode("overwrite")
     .partitionBy("project_key").parquet(issues_location))
    rejects(d).write.mode("overwrite").parquet(quarantine_location)


def completeness(pages: DataFrame) -> DataFrame:
    """Per extract: the total its first page reported against the pages and
    issues that actually landed. Bodies are decoded once: each page becomes one
    row per issue key, the first of which stands for the page."""
    landed = decode(pages).select(*PAGE_KEY, "project_key", "total", "decoded", F.col("doc.issues.key").alias("keys"))
    rows = landed.dropDuplicates(PAGE_KEY).select(
        "*", F.when(F.col("decoded"), F.size("keys")).otherwise(0).alias("size"),
        F.posexplode_outer(F.when(F.col("decoded"), F.col("keys"))).alias("pos", "key"))
    page = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_key = rows.groupBy("extract_id", "key").agg(
        F.min(F.struct("start_at", "fetched_at", "total", "project_key")).alias("first"),
        F.count(F.when(page, 1)).alias("pages"),
        F.count(F.when(page & ~F.col("decoded"), 1)).alias("bad_pages"),
        F.sum(F.when(page, F.col("size")).otherwise(0)).alias("received"))
    return (per_key.groupBy("extract_id").agg(
        F.min("first").alias("first"), F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"),
        F.sum("received").alias("received"), F.count("key").alias("distinct_keys"))
        .select("extract_id", "first.project_key", F.col("first.total").alias("expected_total"), "pages",
                "bad_pages", "received", "distinct_keys",
                ((F.col("bad_pages") == 0) & (F.col("distinct_keys") == F.col("first.total"))).alias("complete")))


def missing_pages(pages: DataFrame) -> DataFrame:
    """Page offsets an extract should hold (0, S, 2S, ... below the first
    page's total T) that never landed."""
    first = pages.groupBy("extract_id").agg(
        F.min_by(F.struct("project_key", "total", "max_results"),
                 F.struct("start_at", "fetched_at")).alias("f"))
    expected = (first.where((F.col("f.total") > 0) & (F.col("f.max_results") > 0))
                .select("extract_id", F.col("f.project_key").alias("project_key"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("f.total") - 1,
                                             F.col("f.max_results").cast("long"))).alias("start_at")))
    landed = pages.select("extract_id", "start_at").distinct()
    return expected.join(landed, ["extract_id", "start_at"], "left_anti").select(
        "extract_id", "project_key", "start_at")
