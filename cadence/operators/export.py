"""JSON documents in the layouts the service endpoints hand out.

Each document is one row with one ``json`` column. Records are built with
``to_json`` (nulls written, never dropped) and gathered with one sorted
``collect_list``: the document itself is a single value, which is the point
of an export, so its size is the size of the listing it serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _document(df: DataFrame, order_key: Column | None, record: Column,
              envelope: str | None) -> DataFrame:
    """Gather ``record`` of every row into one JSON array, ordered by
    ``order_key``, optionally wrapped as ``{envelope: [...]}``."""
    if order_key is None:
        items = df.select(F.to_json(record, _KEEP_NULLS).alias("j"))
        gathered = F.collect_list("j")
    else:
        items = df.select(order_key.alias("k"), F.to_json(record, _KEEP_NULLS).alias("j"))
        gathered = F.transform(F.sort_array(F.collect_list(F.struct("k", "j"))), lambda s: s["j"])
    body = F.concat(F.lit("["), F.array_join(gathered, ","), F.lit("]"))
    if envelope is not None:
        body = F.concat(F.lit(f'{{"{envelope}":'), body, F.lit("}"))
    return items.agg(body.alias("json"))


def trains_json(trains: DataFrame) -> DataFrame:
    record = F.struct(F.col("art_id").alias("ID"), F.col("art_name").alias("Name"),
                      F.col("abbreviation").alias("Abbreviation"),
                      F.col("program_key").alias("JiraProgramLevelKey"),
                      F.col("team_key").alias("JiraTeamLevelKey"))
    return _document(trains, F.col("art_id"), record, "arts")


def configs_json(resolved: DataFrame) -> DataFrame:
    record = F.struct(
        F.col("art_id").alias("ArtID"), F.col("config_id").alias("ConfigID"),
        F.col("art_name").alias("Name"), F.col("code").alias("Code"),
        F.col("and_filter").alias("AndFilter"), F.col("or_filter").alias("OrFilter"),
        F.col("order_by").alias("OrderBy"), F.col("start_field_key").alias("StartFieldKey"),
        F.col("start_field_name").alias("StartFieldName"),
        F.col("end_field_key").alias("EndFieldKey"),
        F.col("end_field_name").alias("EndFieldName"),
        F.col("program_key").alias("JiraProgramLevelKey"),
        F.col("team_key").alias("JiraTeamLevelKey"))
    return _document(resolved, F.col("config_id"), record, "config")


def metrics_json(metrics: DataFrame) -> DataFrame:
    record = F.struct(
        F.col("art_id").alias("art"), F.col("minimum"), F.col("maximum"), F.col("average"),
        F.col("config_id").alias("config"), F.col("min_issue_key").alias("minissue"),
        F.col("max_issue_key").alias("maxissue"), F.col("issues"))
    return _document(metrics, F.col("config_id"), record, "efficiency")


def train_history_json(train_history: DataFrame) -> DataFrame:
    record = F.struct(*[F.col(c) for c in train_history.columns])
    return _document(train_history, F.col("EfficiencyID"), record, None)
