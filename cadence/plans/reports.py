"""Report, data-quality and export jobs over the stored tables.

Each job takes a SparkSession and the root folder of the stored tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import catalog, export, history, quality
from cadence.operators.spans import OUTCOME_QUALIFYING
from cadence.plans import calculation
from cadence.session import fresh_dir
from cadence.sources.tables import Tables

QUALITY_TABLES = ["release_trains", "milestone_fields", "lead_time_rules",
                  "efficiency_history", "legacy_efficiencies"]


def _quality_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in QUALITY_TABLES}


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored history record with its train's and rule's current labels."""
    t = Tables(spark, root)
    return catalog.label_history(t.history, t.trains, t.rules)


# The lookup served when no abbreviation is given: it matches the trains
# abbreviated 'ART-ÉNR' and 'art-enr' alike.
DEFAULT_ABBREVIATION = "art-enr"


def train_history(spark: SparkSession, root: str,
                  abbreviation: str = DEFAULT_ABBREVIATION) -> DataFrame:
    """One train's labelled history, looked up by abbreviation ignoring case
    and accents."""
    t = Tables(spark, root)
    return catalog.train_history(t.history, t.trains, t.rules, abbreviation)


def read_history_all_versions(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write old-layout and current-layout history as one table partitioned by
    snapshot date, to a new folder if no ``location`` is given, and return it."""
    t = Tables(spark, root)
    location = location or fresh_dir(spark, "unified-history")
    unified = history.unify_history(t.history, t.legacy)
    unified.repartition("snapshot_date").write.partitionBy("snapshot_date").parquet(location)
    return spark.read.schema(unified.schema).parquet(location).select(*unified.columns)


def latest_snapshot_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Each train and rule's most recent stored snapshot."""
    return history.latest_snapshot(Tables(spark, root).history)


def lead_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's average next to the previous snapshot of its pair."""
    return history.trend(Tables(spark, root).history)


def rule_metric_drift(spark: SparkSession, root: str, share: float = 0.25) -> DataFrame:
    """Snapshots whose average moved by more than ``share`` since the previous one."""
    return history.drift(Tables(spark, root).history, share)


def verify_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot against the issue rows landed by its day."""
    t = Tables(spark, root)
    pairs = calculation.outcomes(spark, root)[0]
    return history.verify(t.history, t.rules, pairs.where(F.col("outcome") == OUTCOME_QUALIFYING))


def repair_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild the stored history so that it meets its declared keys.

    Writes the kept rows to ``<location>/history``, partitioned by snapshot date,
    and all others with their outcome to ``<location>/quarantine``; returns every
    row's outcome. The stored history is only read."""
    t = Tables(spark, root)
    location = location or fresh_dir(spark, "repaired-history")
    judged = quality.history_outcomes(t.history, t.trains, t.rules)
    # Sorted out once; both tables are written from the result.
    work = fresh_dir(spark, "judged-history")
    judged.write.partitionBy("outcome").parquet(work)
    judged = spark.read.schema(judged.schema).parquet(work)
    kept = judged.where("outcome = 'kept'").drop("outcome")
    kept.repartition("snapshot_date").write.partitionBy("snapshot_date").parquet(f"{location}/history")
    judged.where("outcome <> 'kept'").write.parquet(f"{location}/quarantine")
    return judged.select("efficiency_id", "art_id", "config_id", "snapshot_date", "outcome")


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than a week without a snapshot, per train and rule."""
    return history.gaps(Tables(spark, root).history, 7)


def history_issue_membership(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot and listed issue key."""
    return history.membership(Tables(spark, root).history)


def issue_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each issue first and last counted toward each rule."""
    return history.issue_first_seen(Tables(spark, root).history)


def snapshot_issue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys that joined, left or stayed between consecutive snapshots."""
    return history.issue_changes(Tables(spark, root).history)


def invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared not-null and length limits."""
    return quality.invalid_rows(_quality_tables(Tables(spark, root)))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking the declared unique keys."""
    return quality.duplicate_keys(_quality_tables(Tables(spark, root)))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """References that point at no parent row."""
    return quality.orphan_rows(_quality_tables(Tables(spark, root)))


def repeated_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Issues landed more than once."""
    return quality.repeated_issue_rows(Tables(spark, root).issues)


def milestone_field_fill(spark: SparkSession, root: str) -> DataFrame:
    """Per project and milestone field, how often it is filled and readable."""
    t = Tables(spark, root)
    return quality.milestone_field_fill(t.issues, t.fields)


def export_trains_json(spark: SparkSession, root: str) -> DataFrame:
    """The train listing's JSON document."""
    return export.trains_json(Tables(spark, root).trains)


def export_configs_json(spark: SparkSession, root: str) -> DataFrame:
    """The rule loader's JSON document."""
    return export.configs_json(calculation.resolved_configs(spark, root))


def export_metrics_json(spark: SparkSession, root: str) -> DataFrame:
    """The calculation's JSON hand-over document."""
    return export.metrics_json(calculation.metric_records(spark, root))


def export_train_history_json(spark: SparkSession, root: str,
                              abbreviation: str = DEFAULT_ABBREVIATION) -> DataFrame:
    """One train's history as the history endpoint's JSON body."""
    return export.train_history_json(train_history(spark, root, abbreviation))
