"""Saving metric batches as dated snapshots in the history store.

A batch is one metric record per rule, stamped with a snapshot date. New
history ids continue from the greatest id in the store and the legacy table,
in ascending rule order. Batches are written to their own folder first, so
the ids and values checked are exactly the ones saved, and then each touched
day is replaced in one rename (see ``HistoryStore``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import broadcast_if_small
from cadence.sources.history_store import COLUMNS, HistoryStore


class SnapshotConflict(RuntimeError):
    """The batch collides with snapshots already stored for its day."""


def history_rows(metrics: DataFrame, snapshot_date: dt.date | None = None) -> DataFrame:
    """Metric records as history rows (without ids): keys joined by '|',
    unescaped and uncapped, stamped with the snapshot date (default today)."""
    day = F.lit(snapshot_date) if snapshot_date is not None else F.current_date()
    return metrics.select(
        "art_id", "config_id", "minimum", "maximum", "average",
        F.array_join("issues", "|").alias("issue_keys"), "min_issue_key", "max_issue_key",
        day.alias("snapshot_date"))


def greatest_id(history: DataFrame, legacy: DataFrame) -> int:
    """Greatest history id over the store and the legacy table (0 if none)."""
    ids = history.select("efficiency_id").unionByName(legacy.select("efficiency_id"))
    value = ids.agg(F.max("efficiency_id")).first()[0]
    return int(value or 0)


def with_ids(rows: DataFrame, start: int, order: tuple[str, ...] = ("config_id",)) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order``. Numbering runs on the
    narrow key columns only (one row per rule and day) and is joined back."""
    keys = rows.select(*order).distinct()
    numbered = keys.withColumn(
        "efficiency_id",
        (F.lit(start) + F.row_number().over(Window.orderBy(*order))).cast("long"))
    return rows.join(broadcast_if_small(numbered), list(order)).select(*COLUMNS)


def conflicts(batch: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Batch records whose (train, rule) already has rows for the day, with
    those rows' ids ascending; rows with a null rule never match."""
    existing = (day_rows.where(F.col("config_id").isNotNull())
                .groupBy("art_id", "config_id")
                .agg(F.sort_array(F.collect_list("efficiency_id")).alias("existing_ids")))
    return batch.select("art_id", "config_id").join(existing, ["art_id", "config_id"])


def _repeated(batch: DataFrame) -> DataFrame:
    return batch.groupBy("art_id", "config_id").count().where(F.col("count") > 1)


def append_snapshot(store: HistoryStore, legacy: DataFrame, metrics: DataFrame,
                    snapshot_date: dt.date | None = None, on_conflict: str = "error") -> DataFrame:
    """Append a batch for one day.

    ``on_conflict="error"``: a record whose (train, rule) already has a row
    that day, or occurs twice in the batch, fails the job before anything is
    written to the history. ``"skip"``: such records are left out and the
    rest appended. Returns the appended rows."""
    if on_conflict not in ("error", "skip"):
        raise ValueError(on_conflict)
    day = snapshot_date or dt.date.today()
    staged, batch = store.stage(history_rows(metrics, day))
    try:
        day_rows = store.read_day(day)
        if on_conflict == "error":
            found = conflicts(batch, day_rows).count() + _repeated(batch).count()
            if found:
                raise SnapshotConflict(f"{found} records collide with snapshots of {day}")
        else:
            taken = day_rows.where(F.col("config_id").isNotNull()).select("art_id", "config_id")
            batch = batch.join(taken, ["art_id", "config_id"], "left_anti")
        start = greatest_id(store.read(), legacy)
        saved = store.save_batch(with_ids(batch, start))
        if not saved.isEmpty():
            store.replace_day(day, day_rows.unionByName(saved))
        return saved
    finally:
        store.unstage(staged)


def upsert_snapshot(store: HistoryStore, legacy: DataFrame, metrics: DataFrame,
                    snapshot_date: dt.date | None = None) -> DataFrame:
    """Merge a batch into its day: that day's rows of the same (train, rule)
    are replaced, others stay with their ids. Returns the day after the
    merge."""
    day = snapshot_date or dt.date.today()
    day_rows = store.read_day(day)
    start = greatest_id(store.read(), legacy)
    staged, batch = store.stage(history_rows(metrics, day))
    saved = store.save_batch(with_ids(batch, start))
    store.unstage(staged)
    kept = day_rows.join(saved.select("art_id", "config_id"), ["art_id", "config_id"], "left_anti")
    return store.replace_day(day, kept.unionByName(saved))


def replay_days(store: HistoryStore, legacy: DataFrame, daily: DataFrame) -> DataFrame:
    """Append per-day batches (``daily`` holds metric records with their
    ``snapshot_date``), skipping records whose (train, rule) already has a row
    that day. Ids run day by day, rules ascending within a day. Days commit in
    order, one rename each, so a rerun after a stop resumes at the first day
    not written: the days already written are then skipped as taken."""
    rows = daily.select(
        "art_id", "config_id", "minimum", "maximum", "average",
        F.array_join("issues", "|").alias("issue_keys"), "min_issue_key", "max_issue_key",
        "snapshot_date")
    history = store.read()
    taken = (history.where(F.col("config_id").isNotNull())
             .select("art_id", "config_id", "snapshot_date").distinct())
    batch = rows.join(taken, ["art_id", "config_id", "snapshot_date"], "left_anti")
    start = greatest_id(history, legacy)
    staged, batch = store.stage(batch)
    saved = store.save_batch(with_ids(batch, start, ("snapshot_date", "config_id")))
    store.unstage(staged)
    days = sorted(r.snapshot_date for r in saved.select("snapshot_date").distinct().collect())
    for day in days:
        store.replace_day(day, store.read_day(day).unionByName(
            saved.where(F.col("snapshot_date") == F.lit(day))))
    return saved
