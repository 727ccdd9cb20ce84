"""Data-quality checks for the stored tables.

Parquet declares no keys, lengths or references, so the constraints the
relational schema states are checked as jobs: each finding is a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import milestones as M
from cadence.session import broadcast_if_small

# Declared limits: (table, first column, [(column, max characters or None)]);
# None means the column must not be null and has no length limit.
NOT_NULL_AND_LENGTH = {
    "release_trains": ("art_id", [("art_name", 255), ("abbreviation", 10),
                                  ("program_key", 20), ("team_key", 20)]),
    "milestone_fields": ("field_id", [("field_key", 255), ("field_name", 255)]),
    "lead_time_rules": ("config_id", [("config_name", 50), ("code", 50), ("art_id", None),
                                      ("start_field_id", None), ("end_field_id", None)]),
    "efficiency_history": ("efficiency_id", [("snapshot_date", None)]),
    "legacy_efficiencies": ("efficiency_id", [("snapshot_date", None)]),
}
# Nullable columns that still have a length limit.
LENGTH_ONLY = {
    "efficiency_history": [("min_issue_key", 50), ("max_issue_key", 50)],
}


def invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, broken rule): 'null:COLUMN' or 'length:COLUMN'."""
    parts = []
    for name, (first, cols) in NOT_NULL_AND_LENGTH.items():
        df = tables[name]
        checks = []
        for col, limit in cols:
            checks.append(F.when(F.col(col).isNull(), F.lit(f"null:{col}")))
            if limit is not None:
                checks.append(F.when(F.char_length(F.col(col)) > limit, F.lit(f"length:{col}")))
        for col, limit in LENGTH_ONLY.get(name, []):
            checks.append(F.when(F.char_length(F.col(col)) > limit, F.lit(f"length:{col}")))
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(first).cast("long").alias("row_id"),
            F.explode(F.array_compact(F.array(*checks))).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


# Declared unique keys: table -> list of key column lists.
UNIQUE_KEYS = {
    "release_trains": [["art_id"], ["art_name"], ["abbreviation"], ["program_key"], ["team_key"]],
    "milestone_fields": [["field_id"], ["field_key"], ["field_name"]],
    "lead_time_rules": [["config_id"], ["code"]],
    "efficiency_history": [["efficiency_id"], ["art_id", "config_id", "snapshot_date"]],
    "legacy_efficiencies": [["efficiency_id"], ["art_id", "snapshot_date"]],
}
FIRST_COLUMN = {"release_trains": "art_id", "milestone_fields": "field_id",
                "lead_time_rules": "config_id", "efficiency_history": "efficiency_id",
                "legacy_efficiencies": "efficiency_id"}


def _key_value(df: DataFrame, col: str):
    if dict(df.dtypes)[col] == "string":
        return F.collate(F.col(col), "UNICODE_CI_AI")
    return F.col(col)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Groups of two or more rows sharing every column of a declared unique
    key; text compares ignoring case and accents; rows with a null key
    column are never grouped."""
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables[name]
        first = FIRST_COLUMN[name]
        for key in keys:
            grouped = (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
                       .groupBy(*[_key_value(df, c).alias(f"k{i}") for i, c in enumerate(key)])
                       .agg(F.sort_array(F.collect_list(F.col(first).cast("long"))).alias("row_ids"),
                            F.count(F.lit(1)).alias("rows"))
                       .where(F.col("rows") > 1))
            parts.append(grouped.select(F.lit(name).alias("table_name"),
                                        F.lit(",".join(key)).alias("key_columns"),
                                        "row_ids", "rows"))
    return reduce(DataFrame.unionByName, parts)


# Links: (child table, child column, parent table, parent column).
LINKS = [
    ("lead_time_rules", "art_id", "release_trains", "art_id"),
    ("lead_time_rules", "start_field_id", "milestone_fields", "field_id"),
    ("lead_time_rules", "end_field_id", "milestone_fields", "field_id"),
    ("efficiency_history", "art_id", "release_trains", "art_id"),
    ("efficiency_history", "config_id", "lead_time_rules", "config_id"),
    ("legacy_efficiencies", "art_id", "release_trains", "art_id"),
]


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references that match no parent row."""
    parts = []
    for child, col, parent, pcol in LINKS:
        c = tables[child]
        parents = broadcast_if_small(tables[parent].select(F.col(pcol).alias("_parent")).distinct())
        parts.append(
            c.where(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_parent"), "left_anti")
            .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                    F.col(FIRST_COLUMN[child]).cast("long").alias("row_id"),
                    F.col(col).cast("long").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def repeated_issue_rows(issues: DataFrame) -> DataFrame:
    """Issues landed more than once: rows, distinct fetch times, verbatim
    copies and the first and last fetch."""
    whole = [F.col(c) if c != "fields" else F.array_sort(F.map_entries("fields")) for c in issues.columns]
    # A digest stands for the row, so that no text or map is shuffled.
    rows = issues.select("issue_key", "fetched_at", F.xxhash64(*whole).alias("row"))
    distinct_rows = rows.groupBy("issue_key", "fetched_at", "row").agg(
        F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("issue_key").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("fetched_at").alias("versions"),
        (F.sum("copies") - F.count(F.lit(1))).alias("verbatim"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
        .where(F.col("rows") >= 2)
        .select("issue_key", F.col("rows").cast("long"), "versions",
                F.col("verbatim").cast("long"), "first_fetched", "last_fetched"))


def milestone_field_fill(issues: DataFrame, fields: DataFrame) -> DataFrame:
    """Per project and milestone field: entries, non-empty ones, readable
    ones, and the project's row count."""
    names = fields.groupBy("field_key").agg(
        F.min_by("field_name", "field_id").alias("field_name"))
    entries = issues.select("project_key", F.explode("fields").alias("field_key", "raw"))
    fill = entries.groupBy("project_key", "field_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~M.is_blank(F.col("raw")), 1)).alias("non_empty"),
        F.count(M.parse_milestone(F.col("raw"))).alias("parsed"))
    rows = issues.groupBy("project_key").agg(F.count(F.lit(1)).alias("rows_in_project"))
    return (fill.join(rows, "project_key").join(broadcast_if_small(names), "field_key", "left")
            .select("project_key", "field_key", "field_name", "entries", "non_empty", "parsed",
                    "rows_in_project"))


def history_outcomes(history: DataFrame, trains: DataFrame, rules: DataFrame) -> DataFrame:
    """``history`` with the ``outcome`` of each row: 'no_train' or 'no_rule' for a
    row without its train or rule, 'repeat' for all but the smallest id of a train,
    rule and day, since the first save stands, else 'kept'."""
    first = (history.where("config_id is not null").groupBy("art_id", "config_id", "snapshot_date")
             .agg(F.min("efficiency_id").alias("efficiency_id")).select("efficiency_id", F.lit(True).alias("_first")))
    known_trains = broadcast_if_small(trains.select("art_id", F.lit(True).alias("_train")).distinct())
    known_rules = broadcast_if_small(rules.select("config_id", F.lit(True).alias("_rule")).distinct())
    outcome = (F.when(F.col("_train").isNull(), "no_train").when(F.col("_rule").isNull(), "no_rule")
               .when(F.col("_first").isNull(), "repeat").otherwise("kept"))
    return (history.join(known_trains, "art_id", "left").join(known_rules, "config_id", "left")
            .join(first, "efficiency_id", "left").select(*history.columns, outcome.alias("outcome")))
