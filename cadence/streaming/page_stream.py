"""Continuous ingest of landed search pages.

Pages are read as a stream, decoded against the fixed body schema and
de-duplicated by (extract, offset, landing time, body hash) in the
checkpointed state store, so a page landed twice counts once even when the
copies arrive in different micro-batches. Issue rows go to a file sink
partitioned by project (its commit log makes the output exactly-once across
restarts); undecodable pages go to a quarantine sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.session import fresh_dir
from cadence.sources import pages as P
from cadence.streaming.common import read_stream


def start(spark: SparkSession, root: str, location: str, files_per_batch: int | None = None,
          available_now: bool = True):
    """Start the ingest and quarantine queries; returns both handles."""
    decoded = P.distinct_pages(read_stream(spark, root, "search_pages", files_per_batch))
    issues = P.flatten(decoded).select(*P.ISSUE_COLUMNS)
    bad = P.rejects(decoded)

    def sink(df: DataFrame, name: str, partition_by=None):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{location}/_checkpoints/{name}")
             .option("path", f"{location}/{name}"))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.queryName(f"{name}-{location.rsplit('/', 1)[-1]}").start()

    return sink(issues, "issues", ["project_key"]), sink(bad, "quarantine")


def read_issues(spark: SparkSession, location: str) -> DataFrame:
    """The ingested issue table (only committed micro-batches)."""
    return P.read_ingested(spark, spark.createDataFrame([], schemas.TABLES["search_pages"]), f"{location}/issues")


def stream_ingest_pages(spark: SparkSession, root: str, location: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the continuous ingest until every landed page is processed and
    return the resulting issue table."""
    location = location or fresh_dir(spark, "page-stream")
    for q in start(spark, root, location, files_per_batch):
        q.awaitTermination()
    return read_issues(spark, location)
