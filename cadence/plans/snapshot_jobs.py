"""Scheduled jobs that compute metric batches and save them as snapshots.

Each job reads the stored tables under ``root`` and works on a history store
(``store``; by default a new store under the shared folder, loaded with the
stored ``efficiency_history``). Snapshot dates default to today, as the
scheduled run uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import metrics as MT
from cadence.plans import calculation, ingest
from cadence.plans.snapshots import (append_snapshot, conflicts, history_rows, replay_days,
                                     upsert_snapshot)
from cadence.session import fresh_dir
from cadence.sources.history_store import HistoryStore
from cadence.sources.tables import Tables, table_path


def open_store(spark: SparkSession, root: str, store: str | None) -> HistoryStore:
    """Open ``store``, or create a new one under the shared folder that builds
    on the stored history without copying it. A job called without ``store``
    so starts from the stored history each time; to add to what earlier runs
    saved, name their store."""
    if store is not None:
        return HistoryStore(spark, store)
    return HistoryStore(spark, fresh_dir(spark, "history-store"), table_path(root, "efficiency_history"))


def refresh_history(spark: SparkSession, root: str, snapshot_date: dt.date | None = None,
                    store: str | None = None) -> DataFrame:
    """Resolve rules, compute metrics over all issues and append them as the
    snapshot of the day; any collision fails the job before it writes."""
    hs = open_store(spark, root, store)
    m = calculation.metric_records(spark, root)
    return append_snapshot(hs, Tables(spark, root).legacy, m, snapshot_date, "error")


def refresh_history_from_pages(spark: SparkSession, root: str,
                               snapshot_date: dt.date | None = None,
                               store: str | None = None) -> DataFrame:
    """The whole flow from raw input: ingest pages (quarantining bad ones and
    reporting incomplete extracts), compute metrics, append the snapshot."""
    t = Tables(spark, root)
    work = fresh_dir(spark, "pages-run")
    issues = ingest.ingest_search_pages(spark, root, work)
    ingest.page_completeness(spark, root).where(~F.col("complete")).write.parquet(
        f"{work}/incomplete_extracts")
    hs = open_store(spark, root, store)
    m = ingest.metrics_from_page_issues(spark, root, issues)
    return append_snapshot(hs, t.legacy, m, snapshot_date, "error")


def save_snapshot_skip(spark: SparkSession, root: str, snapshot_date: dt.date | None = None,
                       store: str | None = None) -> DataFrame:
    """Append the day's batch, leaving out records already saved that day."""
    hs = open_store(spark, root, store)
    m = calculation.metric_records(spark, root)
    return append_snapshot(hs, Tables(spark, root).legacy, m, snapshot_date, "skip")


def upsert_snapshot_job(spark: SparkSession, root: str, snapshot_date: dt.date | None = None,
                        store: str | None = None) -> DataFrame:
    """Merge the day's batch, replacing that day's records of the same rule;
    returns the day's rows after the merge."""
    hs = open_store(spark, root, store)
    m = calculation.metric_records(spark, root)
    return upsert_snapshot(hs, Tables(spark, root).legacy, m, snapshot_date)


def latest_stored_day(history: DataFrame) -> dt.date:
    return history.agg(F.max("snapshot_date")).first()[0]


def snapshot_conflicts(spark: SparkSession, root: str,
                       snapshot_date: dt.date | None = None) -> DataFrame:
    """Batch records that would collide with snapshots stored for the day
    (by default the latest stored day)."""
    t = Tables(spark, root)
    day = snapshot_date or latest_stored_day(t.history)
    batch = history_rows(calculation.metric_records(spark, root), day)
    day_rows = t.history.where(F.col("snapshot_date") == F.lit(day))
    return conflicts(batch, day_rows)


def replay_daily_snapshots(spark: SparkSession, root: str, first_day: dt.date | None = None,
                           last_day: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Rebuild history for a range of past days (by default the last week of
    landings), each day over the issue rows landed by its end."""
    t = Tables(spark, root)
    if last_day is None:
        last_day = t.issues.agg(F.max(MT.fetch_day())).first()[0]
    if first_day is None:
        first_day = last_day - dt.timedelta(days=6)
    hs = open_store(spark, root, store)
    q, _ = calculation.ordered_spans(spark, root)
    daily = MT.daily_cumulative(q, first_day, last_day)
    return replay_days(hs, t.legacy, daily)
