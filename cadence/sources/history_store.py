"""The lead-time history store: parquet partitioned by snapshot date.

Layout under ``location``::

    base/...                               history imported in one write
    days/snapshot_date=YYYY-MM-DD/v=NNNNNNNN/...   full content of a changed day
    batches/<id>/...                        the rows each run appended

A day's content is its newest ``v=`` folder if it has one, else its rows in
``base``. Every change to a day writes the day's complete new content to a
staging folder and moves it into place with one folder rename, so a stop in
the middle leaves the day either fully old or fully new, and other days are
never touched. The store assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.session import list_dirs, path_exists, remove_own, rename

COLUMNS = [f.name for f in schemas.HISTORY.fields]


class HistoryStore:
    """``base`` names an existing history table that the store builds on: it is
    read where it lies and never written."""

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._given = base

    # -- layout -------------------------------------------------------------
    @property
    def _base(self) -> str:
        return self._given or f"{self.location}/base"

    @property
    def _days(self) -> str:
        return f"{self.location}/days"

    def _staging(self) -> str:
        return f"{self.location}/_staging/{uuid.uuid4().hex}"

    def _versions(self) -> dict[dt.date, str]:
        """Newest version folder of every changed day (a listing of folder
        names, one per changed day)."""
        out = {}
        for name in list_dirs(self.spark, self._days):
            if not name.startswith("snapshot_date="):
                continue
            day = dt.date.fromisoformat(name.split("=", 1)[1])
            versions = sorted(v for v in list_dirs(self.spark, f"{self._days}/{name}")
                              if v.startswith("v="))
            if versions:
                out[day] = f"{self._days}/{name}/{versions[-1]}"
        return out

    # -- reading ------------------------------------------------------------
    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(schemas.HISTORY).parquet(*paths).select(*COLUMNS)

    def read(self) -> DataFrame:
        """The current history: every day's newest content."""
        versions = self._versions()
        parts = []
        if path_exists(self.spark, self._base):
            base = self._read(self._base)
            if versions:
                base = base.where(~F.col("snapshot_date").isin(list(versions)))
            parts.append(base)
        if versions:
            parts.append(self._read(*versions.values()))
        if not parts:
            return self.spark.createDataFrame([], schemas.HISTORY)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_day(self, day: dt.date) -> DataFrame:
        versions = self._versions()
        if day in versions:
            return self._read(versions[day])
        if path_exists(self.spark, self._base):
            return self._read(self._base).where(F.col("snapshot_date") == F.lit(day))
        return self.spark.createDataFrame([], schemas.HISTORY)

    # -- writing ------------------------------------------------------------
    def import_history(self, history: DataFrame) -> None:
        """Load existing history as the store's base, in one write. The base
        is range-partitioned and sorted by date rather than split into one
        folder per day: a day holds one small record per rule, and the
        files' date statistics already let a day's read skip the rest."""
        if path_exists(self.spark, self._base):
            raise RuntimeError(f"{self._base} already holds history")
        staging = self._staging()
        (history.select(*COLUMNS).repartitionByRange("snapshot_date")
         .sortWithinPartitions("snapshot_date", "efficiency_id").write.parquet(staging))
        rename(self.spark, staging, self._base)

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Compute ``rows`` once into a staging folder; returns the folder
        (to drop with ``unstage``) and the rows read back from it."""
        path = self._staging()
        rows.write.parquet(path)
        return path, self.spark.read.parquet(path)

    def unstage(self, path: str) -> None:
        remove_own(self.spark, path)

    def save_batch(self, rows: DataFrame) -> DataFrame:
        """Write rows about to be appended to their own folder and return
        them read back, so later steps see fixed values."""
        path = f"{self.location}/batches/{uuid.uuid4().hex}"
        staging = self._staging()
        rows.select(*COLUMNS).write.parquet(staging)
        rename(self.spark, staging, path)
        return self._read(path)

    def replace_day(self, day: dt.date, content: DataFrame) -> DataFrame:
        """Make ``content`` the complete rows of ``day`` in one rename."""
        name = f"snapshot_date={day.isoformat()}"
        existing = [v for v in list_dirs(self.spark, f"{self._days}/{name}") if v.startswith("v=")]
        seq = 1 + max((int(v.split("=", 1)[1]) for v in existing), default=0)
        staging = self._staging()
        content.select(*COLUMNS).write.parquet(staging)
        target = f"{self._days}/{name}/v={seq:08d}"
        rename(self.spark, staging, target)
        return self._read(target)
