import json
import os
import tempfile

from cadence.plans import ingest
from cadence.sources import pages as P
from tests import builders as B

T0 = B.ts("2024-06-01T00:00:00")


def page(extract, project, start, total, keys, size=50, fetched=T0, body=None):
    issues = [{"id": str(i), "key": k, "fields": {"customfield_1": "2024-01-01T00:00:00.0",
                                                 "customfield_2": None, "customfield_9": 7}}
              for i, k in enumerate(keys)]
    text = body if body is not None else json.dumps(
        {"expand": "names", "startAt": start, "maxResults": size, "total": total,
         "issues": issues})
    return (project, extract, start, size, total, fetched, text)


def extract(extract_id, n, size=50, skip=()):
    keys = [f"P-{i}" for i in range(n)]
    rows = [page(extract_id, "P", s, n, keys[s:s + size], size)
            for s in range(0, max(n, 1), size) if s not in skip]
    return rows


def test_paging_ordinals_and_completeness(spark):
    rows = []
    for eid, n in enumerate([0, 1, 50, 51, 120], start=1):
        rows += extract(eid, n)
    rows += extract(6, 120, skip=(50,))
    rows.append(rows[-1])  # the same page landed twice
    rows.append(page(7, "Q", 0, 3, [], body='{"startAt": 0, "issues": [{"key": "Q-1"'))
    df = spark.createDataFrame(rows, "project_key string, extract_id bigint, start_at bigint, "
                                     "max_results int, total bigint, fetched_at timestamp, "
                                     "body string")
    issues = P.ingest(df)
    by_extract = {}
    for r in issues.collect():
        by_extract.setdefault(r.extract_id, []).append(r.source_ordinal)
    for eid, n in enumerate([0, 1, 50, 51, 120], start=1):
        assert sorted(by_extract.get(eid, [])) == list(range(n))
    assert sorted(by_extract[6]) == list(range(50)) + list(range(100, 120))
    one = issues.where("extract_id = 2").first()
    assert one.fields == {"customfield_1": "2024-01-01T00:00:00.0", "customfield_2": None,
                          "customfield_9": "7"}
    done = {r.extract_id: r for r in P.completeness(df).collect()}
    assert all(done[e].complete for e in range(1, 6))
    assert (done[6].received, done[6].distinct_keys, done[6].complete) == (70, 70, False)
    assert (done[7].bad_pages, done[7].complete) == (1, False)
    missing = [(r.extract_id, r.start_at) for r in P.missing_pages(df).collect()]
    assert missing == [(6, 50)]
    assert [r.extract_id for r in P.rejects(P.distinct_pages(df)).collect()] == [7]


def test_ingest_writes_partitioned_table(spark, sf001):
    from cadence.sources.tables import Tables
    from tests.oracle import spark_rows
    location = tempfile.mkdtemp(prefix="cadence-ingest-")
    written = ingest.ingest_search_pages(spark, sf001, location)
    direct = P.ingest(Tables(spark, sf001).pages)
    assert spark_rows(written) == spark_rows(direct)
    assert any(n.startswith("project_key=") for n in os.listdir(f"{location}/issues"))


def test_metrics_from_pages_equal_metrics_from_same_rows(spark, sf001):
    from cadence.operators import catalog, metrics, spans
    from cadence.sources.tables import Tables
    t = Tables(spark, sf001)
    got = {r.config_id: r for r in ingest.lead_time_metrics_from_pages(spark, sf001).collect()}
    issues = P.ingest(t.pages)
    resolved = catalog.resolve_configs(t.rules, t.trains, t.fields)
    rs = spans.prepare_rules(resolved, issues, issues.select(*ingest.PAGE_TEXT_COLUMNS))
    assert not any("priority" in x for x in rs.texts.and_texts)
    q = spans.qualifying(spans.scoped_pairs(issues, rs)).collect()
    per_rule = {}
    for r in q:
        per_rule.setdefault(r.config_id, []).append(r)
    assert set(per_rule) == set(got)
    for cid, rows in per_rule.items():
        rows.sort(key=lambda r: (r.extract_id, r.source_ordinal, r.issue_key))
        if rows[0].order_idx is None:
            assert got[cid].issues == [r.issue_key for r in rows]
        else:
            assert sorted(got[cid].issues) == sorted(r.issue_key for r in rows)
        days = [r.days for r in rows]
        assert (got[cid].minimum, got[cid].maximum, got[cid].average) == (
            min(days), max(days), sum(days) // len(days))


PAGES = ("project_key string, extract_id bigint, start_at bigint, max_results int, total bigint, "
         "fetched_at timestamp, body string")


def test_text_after_the_document_is_rejected(spark):
    good = page(1, "P", 0, 1, ["P-1"])
    bodies = [good[-1] + tail for tail in ("", "\n ", " junk", "]", ", {}", "{}")]  # made-up damage
    df = spark.createDataFrame([(*good[:-1], b) for b in bodies], PAGES)
    assert [r.decoded for r in P.decode(df).collect()] == [True, True, False, False, False, False]


def test_ingested_table_keeps_its_types(spark):
    for rows, want in (([page(1, "007", 0, 1, ["007-1"])], ["007"]), ([page(1, "007", 0, 1, [], body="{")], [])):
        root = B.write_tables(spark, tempfile.mkdtemp(prefix="cadence-pages-"), search_pages=rows)
        assert [r.project_key for r in ingest.ingest_search_pages(spark, root).collect()] == want
        from cadence.streaming import page_stream
        assert [r.project_key for r in page_stream.stream_ingest_pages(spark, root).collect()] == want
