"""Read the stored tables under their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet
files). Reading with the declared schema keeps the plans stable and lets the
parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {
            "trains": "release_trains",
            "fields": "milestone_fields",
            "rules": "lead_time_rules",
            "history": "efficiency_history",
            "legacy": "legacy_efficiencies",
            "pages": "search_pages",
        }
        table = aliases.get(name, name)
        if table not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, table)
