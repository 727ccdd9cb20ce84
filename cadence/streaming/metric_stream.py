"""Per-rule lead-time metrics maintained as issue rows land.

Each micro-batch of landed issue rows is joined with the static, broadcast
rules into qualifying spans (a stateless stream-static join). The batch's spans
are stored once, and a new version of every rule's figures is made from them and
the version before: totals add up, and the fastest and slowest span are found
among the new ones and those held so far. So a batch costs what its own rows
cost, however many landed earlier. A tie or the place of a key is decided by the
rows' values, never by batch order.

A version of the metrics table is its figures and the stored spans of all batches
up to it, of which reading makes the key lists.

Every table is written once per batch, from the version before it, so a
replayed batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import rule_text as RT
from cadence.operators import catalog, metrics, spans
from cadence.plans.calculation import MIN_DAYS
from cadence.session import broadcast_if_small, fresh_dir, list_dirs
from cadence.sources.tables import Tables
from cadence.streaming.common import read_stream, write_once

RULE = ["art_id", "config_id"]


def _figures(new: DataFrame, old: DataFrame | None, ruleset: spans.RuleSet) -> DataFrame:
    """Per rule: the days and number of its spans, and its fastest and slowest
    span, from new spans and the figures before them."""
    totals = new.groupBy(*RULE).agg(F.sum("days").alias("days"), F.count("*").alias("spans"))
    rivals = new
    if old is not None:
        totals = totals.unionByName(old.select(*totals.columns))
        for end in ("fastest", "slowest"):
            rivals = rivals.unionByName(old.select(f"{end}.*"))
    span = F.struct(*new.columns)
    ends = metrics.with_arrival(rivals, ruleset).groupBy(*RULE).agg(
        F.min_by(span, F.struct("days", "arrival")).alias("fastest"),
        F.min_by(span, F.struct(-F.col("days"), "arrival")).alias("slowest"))
    return totals.unionByName(ends, allowMissingColumns=True).groupBy(*RULE).agg(
        F.sum("days").alias("days"), F.sum("spans").alias("spans"),
        F.first("fastest", True).alias("fastest"), F.first("slowest", True).alias("slowest"))


def _newest(spark: SparkSession, location: str, before: int | None = None) -> int | None:
    """The newest version of the figures, of those older than batch ``before``."""
    versions = [int(v[2:]) for v in list_dirs(spark, f"{location}/figures") if v.startswith("v=")]
    return max((v for v in versions if before is None or v < before), default=None)


def _publish(spark: SparkSession, location: str, ruleset: spans.RuleSet, columns: list[str]):
    """``columns`` of the spans are stored."""
    def run(batch: DataFrame, epoch: int) -> None:
        folder = f"{location}/spans/batch={epoch:012d}"
        write_once(batch.select(*columns), folder, f"{location}/_staging/spans-{epoch}")
        new = spark.read.parquet(folder)
        before = _newest(spark, location, epoch)
        old = None if before is None else spark.read.parquet(f"{location}/figures/v={before:012d}")
        write_once(_figures(new, old, ruleset), f"{location}/figures/v={epoch:012d}", f"{location}/_staging/figures-{epoch}")
    return run


def latest_metrics(spark: SparkSession, root: str, location: str) -> DataFrame | None:
    """The newest published metrics table, or None before the first."""
    newest = _newest(spark, location)
    if newest is None:
        return None
    figures = spark.read.parquet(f"{location}/figures/v={newest:012d}").select(
        *RULE, F.col("fastest.days").cast("int").alias("minimum"), F.col("slowest.days").cast("int").alias("maximum"),
        F.expr("CAST(days DIV spans AS INT)").alias("average"), F.col("fastest.issue_key").alias("min_issue_key"),
        F.col("slowest.issue_key").alias("max_issue_key"))
    stored = [f"{location}/spans/{b}" for b in list_dirs(spark, f"{location}/spans") if int(b.split("=")[1]) <= newest]
    lists = metrics.issue_lists(metrics.with_arrival(spark.read.parquet(*stored), _ruleset(spark, root))).alias("lists")
    same = [F.col(f"figures.{c}").eqNullSafe(F.col(f"lists.{c}")) for c in RULE]
    return lists.join(broadcast_if_small(figures).alias("figures"), same).select("figures.*", "lists.issues")


def _ruleset(spark: SparkSession, root: str) -> spans.RuleSet:
    t = Tables(spark, root)
    return spans.prepare_rules(catalog.resolve_configs(t.rules, t.trains, t.fields), spark.createDataFrame([], schemas.ISSUES))


def start(spark: SparkSession, root: str, location: str, files_per_batch: int | None = None,
          available_now: bool = True):
    probe = spark.createDataFrame([], schemas.ISSUES)
    ruleset = _ruleset(spark, root)
    sorted_by = {c for text in ruleset.texts.order_texts for c in RT.referenced_columns(probe, text)}
    columns = [*RULE, "order_idx", "days", *sorted(sorted_by | set(metrics.DEFAULT_TIES))]
    stream = read_stream(spark, root, "issues", files_per_batch).repartition(spark.sparkContext.defaultParallelism)
    qualifying = spans.qualifying(spans.scoped_pairs(stream, ruleset), MIN_DAYS)
    w = (qualifying.writeStream.outputMode("append")
         .option("checkpointLocation", f"{location}/_checkpoints/metrics")
         .foreachBatch(_publish(spark, location, ruleset, columns)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_lead_time_metrics(spark: SparkSession, root: str, location: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Run until every landed issue row is processed; return the metrics."""
    location = location or fresh_dir(spark, "metric-stream")
    start(spark, root, location, files_per_batch).awaitTermination()
    out = latest_metrics(spark, root, location)
    return out if out is not None else spark.createDataFrame([], schemas.METRICS)
