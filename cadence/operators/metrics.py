"""Per-rule lead-time metrics over qualifying spans.

All per-rule numbers come from one ``groupBy(art_id, config_id).agg(...)``,
planned as a partial aggregate before the shuffle and a final one after it,
so a rule holding a third of all spans still aggregates in parallel. Only the
``issues`` list puts a whole rule into one cell; it is optional, and the span
table stays the scalable form of the same information.

Arrival order decides ties and the order of the key list. By default it is
``(source_ordinal, issue_key)``; a rule may set its own ``order_by`` text.
Those rules are ranked by a global, range-partitioned sort (so a hot rule is
split over many tasks, unlike a per-rule window) and the rank is carried as
the first field of the ``arrival`` struct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import rule_text as RT
from cadence.operators.spans import RuleSet

DEFAULT_TIES = ("source_ordinal", "issue_key")

METRIC_COLUMNS = ["art_id", "config_id", "minimum", "maximum", "average",
                  "min_issue_key", "max_issue_key", "issues"]


def with_arrival(spans: DataFrame, ruleset: RuleSet,
                 ties: tuple[str, ...] = DEFAULT_TIES) -> DataFrame:
    """Add ``arrival``: a struct whose ascending order is each rule's arrival
    order (its ``order_by`` text if set, then ``ties``)."""
    if ruleset.texts.order_texts:
        # Several sorts read the spans; write the narrow span rows once to
        # the shared checkpoint folder instead of re-running the scan and
        # join for each sort.
        keep = {"art_id", "config_id", "days", "order_idx", "start_ts", "end_ts",
                "fetched_at", *ties}
        for text in ruleset.texts.order_texts:
            keep.update(RT.referenced_columns(spans, text))
        spans = spans.select(*[c for c in spans.columns if c in keep]).checkpoint()
    plain = spans.where(F.col("order_idx").isNull()).withColumn(
        "arrival_rank", F.lit(None).cast("long"))
    parts = [plain]
    tie_sql = ", ".join(f"`{c}`" for c in ties)
    for j, text in enumerate(ruleset.texts.order_texts, start=1):
        subset = spans.where(F.col("order_idx") == j)
        ordered = RT.sorted_by(subset, text, "config_id", tie_sql)
        # Ids grow with the sorted order across and within partitions.
        parts.append(ordered.withColumn("arrival_rank", F.monotonically_increasing_id()))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("arrival", F.struct("arrival_rank", *ties))


def _keys_in_order() -> Column:
    return F.transform(F.sort_array(F.collect_list("arrival")), lambda a: a["issue_key"])


def issue_lists(spans: DataFrame) -> DataFrame:
    """Per rule, every key in arrival order, repeats kept."""
    return spans.groupBy("art_id", "config_id").agg(_keys_in_order().alias("issues"))


#: Truncated mean of whole days.
AVERAGE = "CAST(sum(days) DIV count(1) AS INT)"


def summarize(spans: DataFrame, with_issue_list: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """One metric record per rule with at least one span, or per rule and
    value of the columns ``by``.

    minimum/maximum: least and greatest whole days; average: sum of days
    divided by the count, truncated; min/max_issue_key: first in arrival order
    among the least/greatest; issues: every key in arrival order, repeats kept.
    """
    aggs = [
        F.min("days").cast("int").alias("minimum"),
        F.max("days").cast("int").alias("maximum"),
        F.expr(AVERAGE).alias("average"),
        F.min_by("issue_key", F.struct("days", "arrival")).alias("min_issue_key"),
        F.min_by("issue_key", F.struct((-F.col("days")).alias("neg"), "arrival")).alias("max_issue_key"),
    ]
    if with_issue_list:
        aggs.append(_keys_in_order().alias("issues"))
    out = spans.groupBy("art_id", "config_id", *by).agg(*aggs)
    cols = METRIC_COLUMNS if with_issue_list else METRIC_COLUMNS[:-1]
    return out.select(*cols[:2], *by, *cols[2:])


def in_rule_order(records: DataFrame, *then: str) -> DataFrame:
    """Metric records by ascending rule, as they are handed out."""
    return records.orderBy("config_id", *then)


def histogram(spans: DataFrame) -> DataFrame:
    """Spans per (rule, whole-day value)."""
    return spans.groupBy("config_id", "days").agg(F.count(F.lit(1)).alias("spans"))


def slowest(spans_with_arrival: DataFrame, k: int = 10) -> DataFrame:
    """Each rule's ``k`` slowest spans, ties in arrival order. Spark keeps only
    the first ``k`` of each rule and task before the shuffle."""
    by_rule = Window.partitionBy("config_id").orderBy(F.col("days").desc(), F.col("arrival"))
    return (spans_with_arrival.withColumn("rank", F.row_number().over(by_rule))
            .where(F.col("rank") <= k)
            .select("config_id", F.col("rank").cast("int").alias("rank"), "issue_key",
                    "days", "source_ordinal"))


def quantiles(spans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 85th and 95th percentile of whole days per rule.

    ``percentile_approx`` keeps a mergeable sketch per rule, so it aggregates
    partially before the shuffle; its answer is an actual ``days`` value whose
    rank is within ``n / accuracy`` of the exact rank."""
    pct = F.percentile_approx("days", [0.5, 0.85, 0.95], accuracy)
    return (spans.groupBy("config_id")
            .agg(F.count(F.lit(1)).alias("spans"), pct.alias("p"))
            .select("config_id", "spans", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p85"), F.col("p")[2].cast("int").alias("p95")))


def approx_distinct_issues(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct issue keys per rule."""
    return (spans.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.approx_count_distinct("issue_key", rsd).alias("distinct_issues"))
        .select("config_id", "spans",
                F.least(F.greatest(F.col("distinct_issues"), F.lit(1)), F.col("spans"))
                .cast("long").alias("distinct_issues")))


def issue_rule_overlap(spans: DataFrame) -> DataFrame:
    """Per issue key: distinct rules it counts toward, its spans and its
    longest span."""
    return spans.groupBy("issue_key").agg(
        F.count_distinct("config_id").alias("rules"),
        F.count(F.lit(1)).alias("spans"),
        F.max("days").cast("int").alias("max_days"))


def fetch_day(ts_col: str = "fetched_at"):
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int"))


def daily_cumulative(spans_with_arrival, first_day, last_day) -> DataFrame:
    """Metric records for every day from ``first_day`` to ``last_day``, each
    over the spans of issue rows landed by the end of that day (UTC).

    Spans are aggregated once per (rule, landing day) and the days are then
    accumulated with a running window per rule, so the issue table is read
    once for the whole range rather than once per day."""
    s = (spans_with_arrival.withColumn("landed", fetch_day())
         .where(F.col("landed") <= F.lit(last_day))
         .withColumn("bucket", F.greatest(F.col("landed"), F.lit(first_day))))
    part = s.groupBy("art_id", "config_id", "bucket").agg(
        F.min("days").alias("mn"), F.max("days").alias("mx"),
        F.sum("days").alias("sm"), F.count(F.lit(1)).alias("ct"),
        F.min(F.struct("days", "arrival")).alias("lo"),
        F.min(F.struct((-F.col("days")).alias("neg"), "arrival")).alias("hi"),
        F.collect_list("arrival").alias("keys"))
    grid = (part.groupBy("art_id", "config_id").agg(F.min("bucket").alias("b0"))
            .select("art_id", "config_id",
                    F.explode(F.sequence("b0", F.lit(last_day))).alias("snapshot_date")))
    g = grid.join(part.withColumnRenamed("bucket", "snapshot_date"),
                  ["art_id", "config_id", "snapshot_date"], "left")
    w = (Window.partitionBy("art_id", "config_id").orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keys = F.transform(F.array_sort(F.flatten(F.collect_list("keys").over(w))),
                       lambda a: a["issue_key"])
    return g.select(
        "art_id", "config_id", "snapshot_date",
        F.min("mn").over(w).cast("int").alias("minimum"),
        F.max("mx").over(w).cast("int").alias("maximum"),
        (F.sum("sm").over(w) / F.sum("ct").over(w)).cast("long").cast("int").alias("average"),
        F.min("lo").over(w)["arrival"]["issue_key"].alias("min_issue_key"),
        F.min("hi").over(w)["arrival"]["issue_key"].alias("max_issue_key"),
        keys.alias("issues"))
