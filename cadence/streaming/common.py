"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.session import _fs, path_exists, rename
from cadence.sources.tables import table_path


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Where to stream a stored table from. The file source watches folders;
    a table stored as a single file is streamed through a glob matching just
    that file."""
    path = table_path(root, name)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


#: Micro-batches that a backlog is worked off in, about. Each costs something for
#: every partition, however few rows it holds, so their number must not grow with
#: the backlog.
BACKLOG_BATCHES = 8


def _share_of_backlog(spark: SparkSession, path: str) -> int:
    """Files of one micro-batch if all that landed is to take ``BACKLOG_BATCHES``."""
    fs, p = _fs(spark, path)
    landed = fs.getContentSummary(p).getFileCount() if fs.exists(p) else 1
    return max(1, -(-landed // BACKLOG_BATCHES))


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a stored table under its fixed schema, oldest files first.
    ``files_per_batch`` follows from what has landed unless it is given."""
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxFilesPerTrigger", files_per_batch or _share_of_backlog(spark, table_path(root, name)))
            .option("latestFirst", "false")
            .parquet(stream_path(spark, root, name)))


def write_once(df: DataFrame, target: str, staging: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``target`` unless an earlier attempt already did: the
    rows go to ``staging`` and are moved into place with one rename, so a
    replayed micro-batch never writes its rows twice."""
    spark = df.sparkSession
    if path_exists(spark, target):
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    rename(spark, staging, target)
