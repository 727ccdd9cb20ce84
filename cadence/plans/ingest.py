"""Jobs over landed tracker search pages: ingest, completeness checks and
the lead-time calculation straight from pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import catalog, metrics, spans
from cadence.plans.calculation import MIN_DAYS
from cadence.session import fresh_dir, spread
from cadence.sources import pages as P
from cadence.sources.tables import Tables

# Pages carry only these issue columns, so rule texts may use only them.
PAGE_TEXT_COLUMNS = ["project_key", "issue_key", "source_ordinal"]
PAGE_TIES = ("extract_id", "source_ordinal", "issue_key")


def ingest_search_pages(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Decode landed pages into the issue table (partitioned by project) and
    quarantine undecodable pages; returns the issue table as written."""
    location = location or fresh_dir(spark, "ingested-issues")
    pages = Tables(spark, root).pages
    P.write_ingest(pages, f"{location}/issues", f"{location}/quarantine")
    return P.read_ingested(spark, pages, f"{location}/issues")


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per extract, issues landed against the total the tracker reported."""
    return P.completeness(Tables(spark, root).pages)


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page offsets an extract should hold but that never landed."""
    return P.missing_pages(Tables(spark, root).pages)


def metrics_from_page_issues(spark: SparkSession, root: str, issues: DataFrame) -> DataFrame:
    """Per-rule lead-time metrics over issue rows ingested from pages; arrival
    order is the rule's sort text, then extract, position and key."""
    t = Tables(spark, root)
    resolved = catalog.resolve_configs(t.rules, t.trains, t.fields)
    ruleset = spans.prepare_rules(resolved, issues, issues.select(*PAGE_TEXT_COLUMNS))
    q = spans.qualifying(spans.scoped_pairs(spread(issues), ruleset), MIN_DAYS)
    return metrics.summarize(metrics.with_arrival(q, ruleset, PAGE_TIES))


def lead_time_metrics_from_pages(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Flagship metrics straight from landed search pages. The decoded issues
    and the quarantined pages are kept as tables under ``location``."""
    return metrics_from_page_issues(spark, root, ingest_search_pages(spark, root, location))


def quarantined_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose body does not decode."""
    return P.rejects(P.distinct_pages(Tables(spark, root).pages))


def incomplete_extracts(spark: SparkSession, root: str) -> DataFrame:
    return P.completeness(Tables(spark, root).pages).where(~F.col("complete"))
