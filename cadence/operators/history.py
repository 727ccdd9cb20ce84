"""Reports over the stored lead-time history.

History grows by one record per rule per day, so every report here is a
grouping or a window over (train, rule) pairs, whose rows are bounded by the
number of snapshots of one pair; issue key lists are exploded into rows and
compared with joins rather than with per-row array arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.metrics import fetch_day
from cadence.session import broadcast_if_small

CURRENT_COLUMNS = ["efficiency_id", "art_id", "config_id", "minimum", "maximum", "average",
                   "issue_keys", "min_issue_key", "max_issue_key", "snapshot_date"]


def unify_history(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Old-layout rows (one per train per week, no rule or keys) and
    current-layout rows as one table in the current layout."""
    old = legacy.select(
        "efficiency_id", "art_id", F.lit(None).cast("long").alias("config_id"),
        "minimum", "maximum", "average", F.lit(None).cast("string").alias("issue_keys"),
        F.lit(None).cast("string").alias("min_issue_key"),
        F.lit(None).cast("string").alias("max_issue_key"), "snapshot_date")
    return current.select(*CURRENT_COLUMNS).unionByName(old)


def _with_rule(history: DataFrame) -> DataFrame:
    return history.where(F.col("config_id").isNotNull())


def membership(history: DataFrame) -> DataFrame:
    """One row per history row and listed issue key, with its 1-based place."""
    return (history.where(F.col("issue_keys").isNotNull())
            .select("efficiency_id", "art_id", "config_id", "snapshot_date",
                    F.posexplode(F.split("issue_keys", r"\|", -1)).alias("pos", "issue_key"))
            .select("efficiency_id", "art_id", "config_id", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "issue_key"))


def issue_first_seen(history: DataFrame) -> DataFrame:
    """Per rule and listed issue: first and last snapshot date listing it and
    the number of snapshots that did.

    Repeats are dropped within each snapshot, before its keys become rows, so no
    task holds a row for every snapshot and key, only one per rule and key."""
    same = ["config_id", "efficiency_id", "snapshot_date"]
    snapshots = _with_rule(history).where(F.col("issue_keys").isNotNull()).groupBy(*same).agg(
        F.collect_set("issue_keys").alias("lists"))
    keys = F.array_distinct(F.flatten(F.transform("lists", lambda keys: F.split(keys, r"\|", -1))))
    return snapshots.select(*same, F.explode(keys).alias("issue_key")).groupBy("config_id", "issue_key").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Each (train, rule)'s latest snapshot (greatest id on the same day) and
    how many snapshots the pair has."""
    h = _with_rule(history)
    latest = F.max_by(F.struct("efficiency_id", "snapshot_date", "minimum", "maximum", "average"),
                      F.struct("snapshot_date", "efficiency_id"))
    return (h.groupBy("art_id", "config_id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("snapshots"))
            .select("art_id", "config_id", "l.efficiency_id", "l.snapshot_date", "l.minimum",
                    "l.maximum", "l.average", "snapshots"))


def _pair_order() -> Window:
    return Window.partitionBy("art_id", "config_id").orderBy("snapshot_date", "efficiency_id")


def trend(history: DataFrame) -> DataFrame:
    """Each snapshot next to the previous one of its (train, rule)."""
    w = _pair_order()
    h = _with_rule(history)
    return (h.select("efficiency_id", "art_id", "config_id", "snapshot_date", "average",
                     F.lag("efficiency_id").over(w).alias("prev_efficiency_id"),
                     F.lag("snapshot_date").over(w).alias("prev_date"),
                     F.lag("average").over(w).alias("prev_average"))
            .withColumn("change", (F.col("average") - F.col("prev_average")).cast("int"))
            .withColumn("days_between", F.datediff("snapshot_date", "prev_date").cast("int")))


def drift(history: DataFrame, share: float = 0.25) -> DataFrame:
    """Snapshots whose average moved by more than ``share`` of the previous one
    of the same train and rule; any move from 0 counts, with a null ``drift``."""
    moves = trend(history.where(F.col("average").isNotNull()))
    size = F.abs("prev_average")
    return moves.where(F.abs("change") > share * size).select(
        "efficiency_id", "art_id", "config_id", "snapshot_date", "average", "prev_efficiency_id", "prev_date",
        "prev_average", (F.col("change") / F.nullif(size, F.lit(0))).alias("drift"))


def gaps(history: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Stretches longer than ``max_gap_days`` between consecutive snapshot
    dates of a (train, rule)."""
    days = _with_rule(history).select("art_id", "config_id", "snapshot_date").distinct()
    w = Window.partitionBy("art_id", "config_id").orderBy("snapshot_date")
    return (days.withColumn("gap_end", F.lead("snapshot_date").over(w))
            .where(F.col("gap_end").isNotNull())
            .select("art_id", "config_id", F.col("snapshot_date").alias("gap_start"), "gap_end",
                    F.datediff("gap_end", "snapshot_date").cast("int").alias("gap_days"))
            .where(F.col("gap_days") > max_gap_days))


def issue_changes(history: DataFrame) -> DataFrame:
    """Per snapshot, keys that joined, left or stayed since the previous
    snapshot of the same (train, rule).

    The key sets are exploded into rows and matched with one full outer join
    on (snapshot, key), so a snapshot listing many keys is spread over the
    shuffle instead of being compared as two arrays in one row."""
    h = _with_rule(history).where(F.col("issue_keys").isNotNull())
    w = _pair_order()
    links = h.select("efficiency_id", "art_id", "config_id", "snapshot_date",
                     F.lag("efficiency_id").over(w).alias("prev_efficiency_id"))
    keys = membership(h).select("efficiency_id", "issue_key").distinct()
    cur = keys.join(links.where(F.col("prev_efficiency_id").isNotNull())
                    .select("efficiency_id", "prev_efficiency_id"), "efficiency_id")
    prev = keys.join(links.where(F.col("prev_efficiency_id").isNotNull())
                     .select(F.col("prev_efficiency_id").alias("efficiency_id"),
                             F.col("efficiency_id").alias("next_id")), "efficiency_id")
    matched = (cur.select(F.col("efficiency_id").alias("cur_id"), "issue_key",
                          F.lit(True).alias("in_cur"))
               .join(prev.select(F.col("next_id").alias("cur_id"), "issue_key",
                                 F.lit(True).alias("in_prev")),
                     ["cur_id", "issue_key"], "full_outer"))
    counts = matched.groupBy("cur_id").agg(
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev"), 1)).alias("kept"))
    out = links.join(counts, links.efficiency_id == counts.cur_id, "left")
    has_prev = F.col("prev_efficiency_id").isNotNull()
    return out.select(
        "efficiency_id", "art_id", "config_id", "snapshot_date", "prev_efficiency_id",
        *[F.when(has_prev, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in ("added", "removed", "kept")])


def verify(history: DataFrame, rules: DataFrame, all_spans: DataFrame) -> DataFrame:
    """Each snapshot against the spans whose issue rows had landed by its day
    (``all_spans``, with ``fetched_at``).

    What a snapshot should hold grows from day to day: its figures are running
    ones over the days of a rule, and its keys are those that first landed by
    then. So no day's key list is built; listed keys look up their first day.
    The spans are read for each of these, so they are worked out once and kept in
    the shared checkpoint folder."""
    landed = all_spans.select("art_id", "config_id", "issue_key", "days", fetch_day().alias("day")).checkpoint()
    first_days = landed.groupBy("config_id", "issue_key").agg(F.min("day").alias("day"))
    days = (landed.groupBy("config_id", "day").agg(
        F.min("art_id").alias("art"), F.min("days").alias("low"), F.max("days").alias("high"), F.sum("days").alias("days"),
        F.count("*").alias("spans"), F.lit(0).cast("long").alias("keys"))
        .unionByName(first_days.groupBy("config_id", "day").agg(F.count("*").alias("keys")), allowMissingColumns=True)
        .unionByName(history.select("config_id", F.col("snapshot_date").alias("day")).distinct(), allowMissingColumns=True)
        .groupBy("config_id", "day").agg(
            F.min("art").alias("art"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.sum("days").alias("days"), F.sum("spans").alias("spans"), F.sum("keys").alias("keys")))
    so_far = Window.partitionBy("config_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = days.select(
        "config_id", F.col("day").alias("snapshot_date"), F.min("art").over(so_far).alias("right_art"),
        F.min("low").over(so_far).alias("right_minimum"), F.max("high").over(so_far).alias("right_maximum"),
        F.sum("days").over(so_far).alias("days"), F.sum("spans").over(so_far).alias("spans"), F.sum("keys").over(so_far).alias("keys"))
    records = records.where("spans > 0").withColumn("right_average", F.expr("CAST(days DIV spans AS INT)"))

    listed = membership(history).select("efficiency_id", "config_id", "snapshot_date", "issue_key").distinct()
    found = listed.join(first_days, ["config_id", "issue_key"], "left").groupBy("efficiency_id").agg(
        F.count("*").alias("listed"), F.count(F.when(F.col("day") <= F.col("snapshot_date"), 1)).alias("found"))

    rule_ids = broadcast_if_small(rules.select("config_id", F.lit(True).alias("known")).distinct())
    checked = (history.join(rule_ids, "config_id", "left").join(records, ["config_id", "snapshot_date"], "left")
               .join(found, "efficiency_id", "left"))
    record = F.col("spans").isNotNull() & F.col("known")
    listed_n, found_n = F.coalesce("listed", F.lit(0)), F.coalesce("found", F.lit(0))
    checked = checked.withColumn("unknown_keys", F.when(record, listed_n - found_n)).withColumn(
        "missing_keys", F.when(record, F.col("keys") - found_n))
    wrong = [~F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in ("minimum", "maximum", "average")]
    outcome = (F.when(F.col("known").isNull(), "no_rule").when(F.col("spans").isNull(), "no_record")
               .when(~F.col("art_id").eqNullSafe(F.col("right_art")), "wrong_train")
               .when(wrong[0] | wrong[1] | wrong[2], "figures")
               .when((F.col("unknown_keys") != 0) | (F.col("missing_keys") != 0), "keys").otherwise("match"))
    return checked.select(
        "efficiency_id", "art_id", "config_id", "snapshot_date", outcome.alias("outcome"),
        *[F.when(record, F.col(c)).alias(c) for c in ("right_minimum", "right_maximum", "right_average")],
        "unknown_keys", "missing_keys")
