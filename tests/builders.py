"""Small stored tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from cadence import schemas


def write_tables(spark: SparkSession, root: str, **tables: list[tuple]) -> str:
    """Write each named table's rows under ``root`` with its stored schema;
    tables not given are written empty."""
    os.makedirs(root, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def issue(key, project, ordinal, priority, fields, created="2024-01-01T00:00:00",
          fetched="2024-06-01T00:00:00", updated=None, status="Done"):
    return (key, project, ordinal, "Story", status, priority, None, "made-up summary", None,
            ts(created), ts(updated or fetched), ts(fetched), fields)


def span_issue(key, project, ordinal, priority, start, end, **kw):
    fields = {}
    if start is not None:
        fields["customfield_1"] = start
    if end is not None:
        fields["customfield_2"] = end
    return issue(key, project, ordinal, priority, fields, **kw)


TRAIN_A = (1, "Train A", "ART-A", "A", "AT")
FIELDS = [(1, "customfield_1", "Analysis Start"), (2, "customfield_2", "Final Release")]


def rule(config_id, and_filter=None, or_filter=None, order_by=None, art_id=1, start=1, end=2,
         code=None, name="LEAD"):
    return (config_id, art_id, name, code or f"A_{config_id}", start, end, and_filter,
            or_filter, order_by)


# Spans of project A and one of project B, with the case each one exercises.
EDGE_ISSUES = [
    span_issue("A-7", "A", 1, 2, "2024-01-01T00:00:00.000+0000", "2024-01-06T00:00:00.000+0000"),
    span_issue("A-9", "A", 2, 2, "2024-01-01T00:00:00.000+0000", "2024-01-06T23:00:00.000+0000"),
    span_issue("A-2", "A", 3, 1, "2024-01-01T00:00:00.000+0000", "2024-01-06T00:00:00.001+0000"),
    span_issue("A-4", "A", 4, 1, "2024-01-01T23:00:00.000+0000", "2024-01-08T01:00:00.000+0000"),
    span_issue("A-8", "A", 5, 2, "2024-03-25T09:00:00.000+0000", "2024-04-04T09:30:00.000+0100"),
    span_issue("A-3", "A", 6, 2, "2024-01-01T00:00:00.000+0000", "2024-01-11T20:00:00.000+0000"),
    span_issue("A-5", "A", 7, 1, "2024-02-01T00:00:00.000+0000", "2024-01-01T00:00:00.000+0000"),
    span_issue("A-6", "A", 8, 2, "2024-01-01T00:00:00.000+0000", None),
    span_issue("A-1", "A", 9, 2, "2024-01-01T00:00:00.5", "2024-01-11T12:00:00.5"),
    span_issue("B-1", "B", 10, 3, "2024-01-01T00:00:00.000+0000", "2024-01-31T00:00:00.000+0000"),
]

EDGE_RULES = [
    rule(1),
    rule(2, and_filter="priority = 1"),
    rule(3, and_filter="priority = 1", or_filter="priority = 3"),
    rule(4, order_by="priority"),
    rule(5, and_filter="priority = 9"),
]
