"""Jobs of the lead-time calculation: rules, spans and per-rule metrics.

Each job takes a SparkSession and the root folder of the stored tables and
returns a lazy DataFrame; nothing is collected except the rule texts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import milestones as M
from cadence.functions import rule_text as RT
from cadence.operators import catalog, metrics, spans
from cadence.session import broadcast_if_small, fresh_dir, spread
from cadence.sources.tables import Tables

MIN_DAYS = 5


def list_trains(spark: SparkSession, root: str) -> DataFrame:
    """Every release train with its five columns, as the train listing serves."""
    return catalog.list_trains(Tables(spark, root).trains)


def resolved_configs(spark: SparkSession, root: str) -> DataFrame:
    """Every rule with its train and both milestone fields resolved."""
    t = Tables(spark, root)
    return catalog.resolve_configs(t.rules, t.trains, t.fields)


def _ruleset(t: Tables, issues: DataFrame) -> spans.RuleSet:
    resolved = catalog.resolve_configs(t.rules, t.trains, t.fields)
    return spans.prepare_rules(resolved, issues)


def outcomes(spark: SparkSession, root: str, every_milestone: bool = False) -> tuple[DataFrame, spans.RuleSet]:
    """Every in-scope (rule, issue row) with its span, and the rules."""
    t = Tables(spark, root)
    ruleset = _ruleset(t, t.issues)
    return spans.with_outcomes(spans.scoped_pairs(spread(t.issues), ruleset, every_milestone), MIN_DAYS), ruleset


def current_outcomes(spark: SparkSession, root: str, *more_columns: str, every_milestone: bool = False) -> DataFrame:
    """``outcomes`` over each issue's current row alone. Only columns that are
    asked for or that filter texts read take part."""
    t = Tables(spark, root)
    issues = t.issues
    ruleset = _ruleset(t, issues)
    read = {"project_key", "source_ordinal", *RT.columns_in_filters(issues, ruleset.texts), *more_columns}
    if "fields" not in read and not every_milestone:  # only what rules measure
        issues = issues.withColumn("fields", F.map_filter("fields", lambda k, _v: k.isin(ruleset.field_keys)))
    current = spans.current_rows(spread(issues), sorted(read | {"fields"}))
    return spans.with_outcomes(spans.scoped_pairs(current, ruleset, every_milestone), MIN_DAYS)


def last_fetch(issues: DataFrame) -> dt.datetime | None:
    """When the newest issue row landed, as UTC wall-clock time."""
    micros = issues.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def qualifying_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every (rule, issue row) whose span is strictly over five days, with
    whole days: the scalable form of the metrics."""
    o, _ = outcomes(spark, root)
    return o.where(F.col("outcome") == spans.OUTCOME_QUALIFYING).select(*spans.SPAN_COLUMNS)


def span_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every in-scope (rule, issue row), why it counts or not."""
    o, _ = outcomes(spark, root)
    return spans.span_outcomes(o)


def rule_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, issue rows surviving each stage up to a qualifying span."""
    o, ruleset = outcomes(spark, root)
    return spans.rule_funnel(o, ruleset)


def ordered_spans(spark: SparkSession, root: str) -> tuple[DataFrame, spans.RuleSet]:
    """Qualifying spans with their rule's arrival order attached."""
    o, ruleset = outcomes(spark, root)
    q = o.where(F.col("outcome") == spans.OUTCOME_QUALIFYING)
    return metrics.with_arrival(q, ruleset), ruleset


def metric_records(spark: SparkSession, root: str) -> DataFrame:
    """``lead_time_metrics`` in no particular order, for jobs that go on with them."""
    q, _ = ordered_spans(spark, root)
    return metrics.summarize(q)


def lead_time_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per rule, least/greatest/average whole days, fastest and
    slowest issue, and every contributing key in arrival order; rules ascending."""
    return metrics.in_rule_order(metric_records(spark, root))


def lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's full distribution of whole-day lead times."""
    return metrics.histogram(qualifying_spans(spark, root))


def slowest_issues_top10(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's ten slowest issue rows, ties in arrival order."""
    q, _ = ordered_spans(spark, root)
    return metrics.slowest(q, 10)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p85/p95 of whole days per rule."""
    return metrics.quantiles(qualifying_spans(spark, root))


def approx_distinct_issues(spark: SparkSession, root: str) -> DataFrame:
    """Spans and an estimate of distinct issues per rule."""
    return metrics.approx_distinct_issues(qualifying_spans(spark, root))


def issue_rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Issues that count toward several rules."""
    return metrics.issue_rule_overlap(qualifying_spans(spark, root))


def _written(table: DataFrame, location: str | None, name: str) -> DataFrame:
    """Write ``table`` to ``location``, a new folder if none is given, and
    return it as read back."""
    location = location or fresh_dir(table.sparkSession, name)
    table.write.parquet(location)
    return table.sparkSession.read.schema(table.schema).parquet(location)


def normalized_milestones(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the table of every milestone entry of every issue row with its
    wall-clock time, and return it."""
    issues = Tables(spark, root).issues
    entries = issues.select("issue_key", "project_key", "source_ordinal", "fetched_at",
                            F.explode("fields").alias("field_key", "raw"))
    return _written(entries.withColumn("ts", M.parse_milestone(F.col("raw"))), location, "milestones")


def malformed_milestones(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the milestone entries that cannot be read to a quarantine table,
    with the reason, and return it."""
    issues = Tables(spark, root).issues
    entries = issues.select("issue_key", "project_key", "source_ordinal",
                            F.explode("fields").alias("field_key", "raw"))
    rejected = entries.withColumn("reason", M.milestone_reason(F.col("raw"))).where(F.col("reason").isNotNull())
    return _written(rejected, location, "malformed-milestones")


def invalid_rule_text(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose filter or sort text cannot run against the issue table."""
    t = Tables(spark, root)
    rules = t.rules
    texts = RT.compile_texts(rules, t.issues)
    parts = []
    for kind in RT.TEXT_COLUMNS:
        bad = sorted(text for k, text in texts.invalid if k == kind)
        parts.append(rules.where(RT.present(F.col(kind)) & F.col(kind).isin(bad))
                     .select("config_id", F.lit(kind).alias("column_name"),
                             F.col(kind).alias("text")))
    return reduce(DataFrame.unionByName, parts)


def silent_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that produce no metric row, with the first reason that applies:
    no_train, no_field, bad_text, no_issues or no_span."""
    t = Tables(spark, root)
    issues = t.issues
    rules = t.rules
    trains = t.trains.select("art_id", F.lit(True).alias("has_train"))
    field_ids = t.fields.select("field_id")
    start_ok = field_ids.select(F.col("field_id").alias("start_field_id"),
                                F.lit(True).alias("has_start"))
    end_ok = field_ids.select(F.col("field_id").alias("end_field_id"),
                              F.lit(True).alias("has_end"))
    ruleset = _ruleset(t, issues)
    texts = RT.compile_texts(rules, issues)
    funnel = spans.rule_funnel(
        spans.with_outcomes(spans.scoped_pairs(spread(issues), ruleset), MIN_DAYS), ruleset)
    checked = (rules.join(broadcast_if_small(trains), "art_id", "left")
               .join(broadcast_if_small(start_ok), "start_field_id", "left")
               .join(broadcast_if_small(end_ok), "end_field_id", "left")
               .withColumn("text_ok", RT.texts_valid(rules, texts))
               .join(funnel, "config_id", "left"))
    reason = (F.when(F.col("has_train").isNull(), "no_train")
              .when(F.col("has_start").isNull() | F.col("has_end").isNull(), "no_field")
              .when(~F.col("text_ok"), "bad_text")
              .when(F.coalesce(F.col("in_scope"), F.lit(0)) == 0, "no_issues")
              .when(F.coalesce(F.col("qualifying"), F.lit(0)) == 0, "no_span"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("config_id", "art_id", "reason"))
