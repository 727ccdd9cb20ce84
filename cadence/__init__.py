"""cadence: lead-time analytics for agile release trains on Spark.

Given a large table of tracker issues and a small table of measurement rules
(a project, a start milestone, an end milestone and optional filters), cadence
computes per-rule lead-time metrics, keeps a dated history of them, and serves
reports and data-quality checks, all as DataFrame jobs.
"""

__all__ = ["schemas", "session"]
