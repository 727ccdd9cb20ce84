"""The rule catalog: trains, milestone fields and measurement rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import broadcast_if_small

RESOLVED_COLUMNS = [
    "art_id", "config_id", "art_name", "config_name", "code", "and_filter",
    "or_filter", "order_by", "start_field_key", "start_field_name",
    "end_field_key", "end_field_name", "program_key", "team_key",
]


def list_trains(trains: DataFrame) -> DataFrame:
    """Every train with all five columns, unchanged."""
    return trains.select("art_id", "art_name", "abbreviation", "program_key", "team_key")


def resolve_configs(rules: DataFrame, trains: DataFrame, fields: DataFrame) -> DataFrame:
    """Each rule with its train and both milestone fields (inner joins: a rule
    whose train or either field is missing drops out). ``art_name`` is the
    train's name."""
    t = trains.select("art_id", "art_name", "program_key", "team_key")
    start = fields.select(
        F.col("field_id").alias("start_field_id"),
        F.col("field_key").alias("start_field_key"),
        F.col("field_name").alias("start_field_name"))
    end = fields.select(
        F.col("field_id").alias("end_field_id"),
        F.col("field_key").alias("end_field_key"),
        F.col("field_name").alias("end_field_name"))
    return (rules.join(t, "art_id").join(start, "start_field_id")
            .join(end, "end_field_id").select(*RESOLVED_COLUMNS))


def label_history(history: DataFrame, trains: DataFrame, rules: DataFrame) -> DataFrame:
    """History rows with their train's and rule's current labels. The train
    comes from the history row itself, not from its rule; both joins are
    inner, so rows with a null or unknown rule or train vanish."""
    t = broadcast_if_small(trains.select("art_id", "art_name", "abbreviation"))
    r = broadcast_if_small(rules.select("config_id", "config_name", "code"))
    return history.join(t, "art_id").join(r, "config_id").select(
        "efficiency_id", "art_id", "art_name", "abbreviation", "config_id",
        "config_name", "code", "minimum", "maximum", "average", "issue_keys",
        "min_issue_key", "max_issue_key", "snapshot_date")


def abbreviation_matches(abbreviation: str):
    """Abbreviation lookup ignoring case and accents; the argument is bound as
    a literal, never spliced into SQL."""
    return F.collate(F.col("abbreviation"), "UNICODE_CI_AI") == F.lit(abbreviation)


def train_history(history: DataFrame, trains: DataFrame, rules: DataFrame,
                  abbreviation: str) -> DataFrame:
    """One train's labelled history in the history endpoint's layout."""
    chosen = trains.where(abbreviation_matches(abbreviation))
    return label_history(history, chosen, rules).select(
        F.col("art_id").alias("ArtID"),
        F.col("art_name").alias("ArtName"),
        F.col("abbreviation").alias("ArtAbbreviation"),
        F.col("efficiency_id").alias("EfficiencyID"),
        F.col("minimum").alias("Minimum"),
        F.col("average").alias("Average"),
        F.col("maximum").alias("Maximum"),
        F.date_format("snapshot_date", "yyyy-MM-dd").alias("PipelineEfficiencyDate"),
        F.col("issue_keys").alias("IssueKeys"),
        F.col("min_issue_key").alias("MinIssueKey"),
        F.col("max_issue_key").alias("MaxIssueKey"),
        F.col("config_name").alias("ConfigurationName"),
        F.col("code").alias("ConfigurationCode"))
