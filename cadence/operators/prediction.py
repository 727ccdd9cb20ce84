"""How long unfinished issues will take, learned from finished ones.

What is left of an issue depends most on the last milestone it passed and on how
long ago that was. So finished issues are asked, for every milestone they passed
and for growing waits after it: of those that still waited then, how long did it
take from the milestone to the end? The medians form a small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import milestones as M
from cadence.operators.flow import unfinished
from cadence.session import broadcast_if_small


def _days(duration: Column) -> Column:
    return M.exact_seconds(duration).cast("double") / 86400


def _wait(days: Column) -> Column:
    """Waits in steps that grow by the square root of two, from one day on."""
    return F.when(days < 1, 0).otherwise(1 + F.floor(2 * F.log2(days)).cast("int"))


def _passed(until: Column) -> Column:
    """The milestones from the start until a time, in order."""
    inside = F.filter(F.map_entries("parsed"), lambda e: (e["value"] >= F.col("start_ts")) & (e["value"] <= until))
    return F.array_sort(F.transform(inside, lambda e: F.struct(e["value"].alias("at"), e["key"].alias("key"))))


def learn_remaining(pairs: DataFrame, now: Column) -> DataFrame:
    """Median days from a milestone (``key``) to the end, by end milestone and
    ``wait`` so far, over issues finished by ``now``."""
    done = pairs.where((F.col("end_ts") > F.col("start_ts")) & (F.col("end_ts") <= now)).select(
        "end_field_key", "end_ts", F.filter(_passed(F.col("end_ts")), lambda p: p["at"] < F.col("end_ts")).alias("path"))
    steps = done.select("end_field_key", F.inline(F.transform("path", lambda p, i: F.struct(
        p["key"].alias("key"), _days(F.coalesce(F.get("path", i + 1)["at"], F.col("end_ts")) - p["at"]).alias("wait"),
        _days(F.col("end_ts") - p["at"]).alias("remaining")))))
    waits = steps.select("end_field_key", "key", "remaining", F.explode(F.sequence(F.lit(0), _wait(F.col("wait")))).alias("wait"))
    return waits.groupBy("end_field_key", "key", "wait").agg(F.percentile_approx("remaining", 0.5, 1000).alias("remaining"))


def predict(pairs: DataFrame, at: dt.datetime) -> DataFrame:
    """Days from start to end that each issue unfinished at ``at`` will take.

    Milestones dated later count as absent. An issue that waits longer than any
    finished one did is expected to end at once, so no prediction is below the
    issue's age."""
    now = F.lit(at).cast("timestamp_ntz")
    waiting = pairs.where((F.col("start_ts") <= now) & (unfinished() | (F.col("end_ts") > now))).select(
        "config_id", "issue_key", "start_ts", "end_field_key", F.element_at(_passed(now), -1).alias("last"))
    waiting = waiting.select("*", F.col("last.key").alias("key"), _wait(_days(now - F.col("last.at"))).alias("wait"))
    age = now - F.col("start_ts")
    learned = broadcast_if_small(learn_remaining(pairs, now).checkpoint())  # else counting its rows would learn twice
    return waiting.join(learned, ["end_field_key", "key", "wait"], "left").select(
        "config_id", "issue_key", "start_ts", M.whole_days(age).alias("age_days"),
        F.greatest(_days(age), _days(F.col("last.at") - F.col("start_ts")) + F.col("remaining")).alias("predicted_days"))
