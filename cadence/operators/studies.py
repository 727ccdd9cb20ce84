"""Studies of finished lead times: where they are spent, when they changed and
which kinds of issue take longer.

Each takes qualifying spans and sums them into small counts before any window
runs over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import milestones as M
from cadence.operators import metrics


def breakdown(all_spans: DataFrame) -> DataFrame:
    """Per rule and pair of neighbouring milestones: how many spans pass from
    one to the other, the days that takes in all, and its share of the rule's.

    A span is cut at every milestone of its issue (``parsed``) strictly between
    its start and end; milestones at the same time follow their keys."""
    def point(at: Column, key: Column) -> Column:
        return F.struct(at.alias("at"), key.alias("key"))

    inside = F.filter(F.map_entries("parsed"), lambda e: (e["value"] > F.col("start_ts")) & (e["value"] < F.col("end_ts")))
    path = F.concat(F.array(point(F.col("start_ts"), F.col("start_field_key"))),
                    F.array_sort(F.transform(inside, lambda e: point(e["value"], e["key"]))),
                    F.array(point(F.col("end_ts"), F.col("end_field_key"))))
    paths = all_spans.select("config_id", path.alias("path"))
    steps = paths.select("config_id", F.inline(F.arrays_zip(
        F.slice("path", 1, F.size("path") - 1).alias("a"), F.slice("path", 2, F.size("path") - 1).alias("b"))))
    totals = steps.groupBy("config_id", F.col("a.key").alias("from_field_key"), F.col("b.key").alias("to_field_key")).agg(
        F.count("*").alias("segments"), F.sum(M.exact_seconds(F.col("b.at") - F.col("a.at"))).cast("double").alias("seconds"))
    return totals.select(
        "config_id", "from_field_key", "to_field_key", "segments", (F.col("seconds") / 86400).alias("total_days"),
        (F.col("seconds") / F.sum("seconds").over(Window.partitionBy("config_id"))).alias("share"))


def by_window(spans_with_arrival: DataFrame, window: str = "month") -> DataFrame:
    """Metric records per rule and calendar ``month`` or ``week`` of completion."""
    if window not in ("month", "week"):
        raise ValueError(window)
    start = F.trunc(F.col("end_ts").cast("date"), window)
    return metrics.summarize(spans_with_arrival.withColumn("window_start", start), by=("window_start",))


def shift(current_spans: DataFrame) -> DataFrame:
    """The week from which each rule's lead times differ most from those before
    (Pettitt's test), and whether that is more than chance.

    A span's part in the score, how many of the rule's spans have more days less
    those that have fewer, depends on its days alone. So it is found once per
    rule and number of days, and summed over the weeks."""
    counts = current_spans.groupBy("config_id", M.week_of(F.col("end_ts")).alias("week"), "days").agg(F.count("*").alias("n"))
    rule = Window.partitionBy("config_id")
    upward = rule.orderBy("days")
    ranks = counts.groupBy("config_id", "days").agg(F.sum("n").alias("same")).select(
        "config_id", "days",
        (F.sum("same").over(rule) - 2 * F.sum("same").over(upward) + F.col("same")).alias("more_less_fewer"))
    weeks = counts.join(ranks, ["config_id", "days"]).groupBy("config_id", "week").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("days")).alias("days"),
        F.sum(F.col("n") * F.col("more_less_fewer")).alias("score"))
    before = rule.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    splits = weeks.select(
        "config_id", "week", F.sum("score").over(before).alias("score"), F.sum("n").over(before).alias("n_before"),
        F.sum("days").over(before).alias("days_before"), F.sum("n").over(rule).alias("n"), F.sum("days").over(rule).alias("days"))
    best = splits.where("n_before is not null").groupBy("config_id").agg(
        F.max_by(F.struct("*"), F.struct(F.abs("score"), -F.datediff("week", F.lit("1970-01-01")))).alias("b")).select("b.*")
    n = F.col("n").cast("double")
    return best.select(
        "config_id", F.col("week").alias("shift_week"), "score", F.col("n_before").alias("spans_before"),
        (F.col("n") - F.col("n_before")).alias("spans_after"),
        F.expr("CAST(days_before DIV n_before AS INT)").alias("average_before"),
        F.expr("CAST((days - days_before) DIV (n - n_before) AS INT)").alias("average_after"),
        (2 * F.exp(-6 * F.col("score").cast("double") ** 2 / (n ** 3 + n ** 2)) < 0.05).alias("shifted"))


def slow_kinds(current_spans: DataFrame) -> DataFrame:
    """Per rule and kind of issue, a trait or two traits together: its spans,
    their average, and that of the rule's other spans."""
    traits = F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.array(F.concat(F.lit("type="), F.col("issue_type")), F.concat(F.lit("priority="), F.col("priority"))),
        F.transform(F.coalesce("labels", F.array().cast("array<string>")), lambda x: F.concat(F.lit("label="), F.lower(x)))))))
    pairs = F.flatten(F.transform("traits", lambda a, i: F.concat(
        F.array(F.struct(a.alias("trait"), F.lit("").alias("and_trait"))),
        F.transform(F.slice("traits", i + 2, F.size("traits")), lambda b: F.struct(a.alias("trait"), b.alias("and_trait"))))))
    kinds = (current_spans.select("config_id", "days", traits.alias("traits")).select("config_id", "days", F.inline(pairs))
             .groupBy("config_id", "trait", "and_trait").agg(F.count("*").alias("spans"), F.sum("days").alias("days")))
    rules = current_spans.groupBy("config_id").agg(F.count("*").alias("all_spans"), F.sum("days").alias("all_days"))
    return kinds.join(rules, "config_id").select(
        "config_id", "trait", "and_trait", "spans", F.expr("CAST(days DIV spans AS INT)").alias("average"),
        F.expr("CAST((all_days - days) DIV nullif(all_spans - spans, 0) AS INT)").alias("average_rest"))


def milestone_edits(issues: DataFrame) -> DataFrame:
    """Milestones whose time differs between successive landed versions of an
    issue, one appearing or vanishing included. Rows landed at the same time are
    copies of one version."""
    versions = issues.select("issue_key", "fetched_at", F.map_filter(
        F.transform_values("fields", lambda _k, v: M.parse_milestone(v)), lambda _k, v: v.isNotNull()).alias("times"))
    by_issue = Window.partitionBy("issue_key").orderBy("fetched_at")
    steps = versions.groupBy("issue_key", "fetched_at").agg(F.first("times").alias("times")).select(
        "*", F.lag(F.struct("fetched_at", "times")).over(by_issue).alias("prev")).where("prev is not null")
    keys = F.array_union(F.map_keys("prev.times"), F.map_keys("times"))
    fields = steps.select("issue_key", F.explode(keys).alias("field_key"), F.col("prev.fetched_at").alias("prev_fetched_at"),
                          "fetched_at", "times", "prev")
    return fields.select(
        "issue_key", "field_key", "prev_fetched_at", "fetched_at",
        F.try_element_at("prev.times", F.col("field_key")).alias("old_ts"),
        F.try_element_at("times", F.col("field_key")).alias("new_ts")).where(~F.col("old_ts").eqNullSafe(F.col("new_ts")))
