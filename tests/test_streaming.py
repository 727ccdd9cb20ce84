import os
import shutil
import tempfile

import pytest

from cadence import schemas
from cadence.plans import calculation as C
from cadence.sources import pages as P
from cadence.sources.tables import Tables
from cadence.streaming import issue_state, metric_stream, page_stream
from tests.oracle import spark_rows


def _flat_copy(spark, src_root, name, parts):
    root = tempfile.mkdtemp(prefix="cadence-stream-")
    rows = Tables(spark, src_root).__getattr__(name).collect()
    staging = os.path.join(root, "staging")
    flat = os.path.join(root, f"{name}.parquet")
    os.makedirs(flat)
    step = max(1, len(rows) // parts + 1)
    for n, i in enumerate(range(0, len(rows), step)):
        d = os.path.join(staging, str(n))
        spark.createDataFrame(rows[i:i + step], schemas.TABLES[name]).coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"{n:04d}.parquet"))
    for other in ("release_trains", "milestone_fields", "lead_time_rules"):
        os.symlink(os.path.join(src_root, f"{other}.parquet"),
                   os.path.join(root, f"{other}.parquet"))
    return root


def test_metric_stream_equals_batch(spark, sf001):
    root = _flat_copy(spark, sf001, "issues", 4)
    got = metric_stream.stream_lead_time_metrics(spark, root,
                                                 tempfile.mkdtemp(prefix="cadence-mout-"))
    assert spark_rows(got) == spark_rows(C.lead_time_metrics(spark, sf001))


def test_latest_issue_state(spark, sf001, monkeypatch):
    monkeypatch.setattr(issue_state, "MERGE_EVERY", 2)  # merged once, and one batch after
    root = _flat_copy(spark, sf001, "issues", 3)
    got = issue_state.stream_latest_issue_state(spark, root,
                                                tempfile.mkdtemp(prefix="cadence-sout-"))
    want = issue_state.latest_versions(Tables(spark, sf001).issues)
    assert spark_rows(got) == spark_rows(want)


def test_page_stream_equals_batch_ingest(spark, sf001):
    root = _flat_copy(spark, sf001, "search_pages", 3)
    got = page_stream.stream_ingest_pages(spark, root, tempfile.mkdtemp(prefix="cadence-pout-"))
    want = P.ingest(Tables(spark, sf001).pages)
    assert spark_rows(got.select(*P.ISSUE_COLUMNS)) == spark_rows(want)


@pytest.mark.parametrize("table,job,batch", [
    ("issues", metric_stream.stream_lead_time_metrics, lambda spark, root: C.lead_time_metrics(spark, root)),
    ("issues", issue_state.stream_latest_issue_state, lambda spark, root: issue_state.latest_versions(Tables(spark, root).issues)),
    ("search_pages", page_stream.stream_ingest_pages, lambda spark, root: P.ingest(Tables(spark, root).pages)),
], ids=["metrics", "state", "pages"])
def test_a_stopped_stream_goes_on_where_it_was(spark, sf0001, tmp_path, table, job, batch):
    root, place = _flat_copy(spark, sf0001, table, 3), str(tmp_path)
    landed = os.path.join(root, f"{table}.parquet")
    *_, late = sorted(os.listdir(landed))
    os.rename(os.path.join(landed, late), os.path.join(root, late))
    early = spark_rows(job(spark, root, place))
    assert early == spark_rows(batch(spark, root))
    os.rename(os.path.join(root, late), os.path.join(landed, late))
    spark.catalog.clearCache()
    assert spark_rows(job(spark, root, place)) == spark_rows(batch(spark, sf0001)) != early


@pytest.mark.parametrize("table,job,query", [
    ("issues", metric_stream.stream_lead_time_metrics, "metrics"),
    ("issues", issue_state.stream_latest_issue_state, "state"),
    ("search_pages", page_stream.stream_ingest_pages, "issues"),
], ids=["metrics", "state", "pages"])
def test_a_backlog_of_many_files_takes_few_batches(spark, sf0001, tmp_path, table, job, query):
    root = _flat_copy(spark, sf0001, "issues", 1)
    table_of_one = os.path.join(root, "issues.parquet")
    landed = os.path.join(root, f"{table}.parquet")
    if table != "issues":
        os.makedirs(landed)
        table_of_one = os.path.join(sf0001, f"{table}.parquet")
    source = table_of_one if os.path.isfile(table_of_one) else os.path.join(table_of_one, os.listdir(table_of_one)[0])
    for n in range(1, 18):
        shutil.copy(source, os.path.join(landed, f"{n:04d}.parquet"))
    job(spark, root, str(tmp_path))
    done = [f for f in os.listdir(tmp_path / "_checkpoints" / query / "commits") if f.isdigit()]
    assert 1 < len(done) <= 8
