"""The latest state of every issue, maintained from the stream of landed
issue versions.

A streaming aggregation keeps, per issue key, the version with the greatest
(updated_at, fetched_at, source_ordinal) in the checkpointed state store, so
a late or repeated version never replaces a newer one. Each micro-batch's
changed keys are upserted into the state table: the table is a set of
per-batch update folders, each written once, and reading it keeps, per key,
the row from the newest batch. Now and then all folders so far are merged into
one, and reading starts from the newest of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_dir, list_dirs
from cadence.streaming.common import read_stream, write_once

STATE_COLUMNS = ["issue_key", "project_key", "source_ordinal", "issue_type", "status",
                 "priority", "updated_at", "fetched_at", "fields"]


def latest_versions(issues: DataFrame) -> DataFrame:
    """Per issue key, the version with the greatest (updated_at, fetched_at,
    source_ordinal); works on batch and streaming input alike."""
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    rank = F.struct("updated_at", "fetched_at", "source_ordinal")
    return (issues.groupBy("issue_key").agg(F.max_by(row, rank).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS]))


#: Batches between two merges.
MERGE_EVERY = 20


def _upsert(spark: SparkSession, location: str):
    def run(batch: DataFrame, epoch: int) -> None:
        write_once(batch.withColumn("batch_id", F.lit(epoch).cast("long")),
                   f"{location}/updates/batch={epoch:012d}",
                   f"{location}/_staging/{epoch}")
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            write_once(read_state(spark, location).withColumn("batch_id", F.lit(epoch).cast("long")),
                       f"{location}/merged/batch={epoch:012d}", f"{location}/_staging/merged-{epoch}")
    return run


def read_state(spark: SparkSession, location: str) -> DataFrame:
    """The state table: per key, the row of the newest batch that changed it."""
    merged = max(list_dirs(spark, f"{location}/merged"), default="")
    folders = [f"{location}/updates/{b}" for b in list_dirs(spark, f"{location}/updates") if b > merged]
    updates = spark.read.parquet(*folders, *([f"{location}/merged/{merged}"] if merged else []))
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    return (updates.groupBy("issue_key").agg(F.max_by(row, "batch_id").alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS]))


def start(spark: SparkSession, root: str, location: str, files_per_batch: int | None = None,
          available_now: bool = True):
    stream = latest_versions(read_stream(spark, root, "issues", files_per_batch))
    w = (stream.writeStream.outputMode("update")
         .option("checkpointLocation", f"{location}/_checkpoints/state")
         .foreachBatch(_upsert(spark, location)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_latest_issue_state(spark: SparkSession, root: str, location: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run until every landed issue row is processed; return the state."""
    location = location or fresh_dir(spark, "issue-state")
    start(spark, root, location, files_per_batch).awaitTermination()
    return read_state(spark, location)
