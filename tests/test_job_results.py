"""Jobs whose results other tests only touch: fill, exports and page reports."""

import datetime as dt
import json
from collections import Counter

import pytest

from cadence.plans import calculation, ingest, reports, snapshot_jobs
from cadence.plans.snapshots import SnapshotConflict
from tests import builders as B
from tests import plain


@pytest.fixture(scope="module")
def rows():
    rows = plain.made_up_issues(5, 60)
    rows[0]["fields"] = {"customfield_1": " ", "customfield_4": " \t", "unknown": "x"}
    return rows


def page(extract, start, keys, total, body=None, hour=0):
    """A made-up search page; every issue spans ten days."""
    issues = [{"id": k, "key": k, "fields": {"customfield_1": "2024-01-01T00:00:00.000+0100", "customfield_4": "2024-01-11T00:00:00.000+0100"}}
              for k in keys]
    return ("A", extract, start, 2, total, B.ts(f"2024-06-01T{hour:02}:00:00"), body or json.dumps({"total": total, "issues": issues}))


PAGES = [page(1, 0, ["A-1", "A-2"], 3), page(1, 2, ["A-3"], 3), page(1, 2, ["A-3"], 3),  # landed twice
         page(2, 0, ["A-4", "A-5"], 4), page(2, 2, [], 4, body='{"issues": [{"key"'), page(3, 0, ["A-6", "A-6"], 2), page(4, 0, [], 0)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, rows):
    return plain.write(spark, str(tmp_path_factory.mktemp("jobs")), rows, search_pages=PAGES)


def test_milestone_field_fill(spark, root, rows):
    want, size = {}, Counter(r["project"] for r in rows)
    for r in rows:
        for k, v in r["fields"].items():
            n = want.setdefault((r["project"], k), [0, 0, 0])
            for i, yes in enumerate((True, bool(v and v.strip()), bool(plain.parse(v)))):
                n[i] += yes
    names = {key: name for _, key, name in plain.FIELDS}
    got = {(r.project_key, r.field_key): r for r in reports.milestone_field_fill(spark, root).collect()}
    assert {k: [r.entries, r.non_empty, r.parsed] for k, r in got.items()} == want
    assert all(r.field_name == names.get(f) and r.rows_in_project == size[p] for (p, f), r in got.items())


def test_white_space_counts_as_no_milestone(spark, root, rows):
    own = calculation.span_outcomes(spark, root).where("issue_key = 'K-0' and source_ordinal = 0").collect()
    assert {r.outcome for r in own} <= {"missing"}


def test_metrics_document(spark, root):
    (doc,) = reports.export_metrics_json(spark, root).collect()
    want = [{"art": r.art_id, "minimum": r.minimum, "maximum": r.maximum, "average": r.average, "config": r.config_id,
             "minissue": r.min_issue_key, "maxissue": r.max_issue_key, "issues": r.issues}
            for r in calculation.lead_time_metrics(spark, root).collect()]
    assert want and json.loads(doc.json) == {"efficiency": want}


def test_page_reports(spark, root):
    (bad,) = ingest.quarantined_pages(spark, root).collect()
    assert (bad.extract_id, bad.start_at, bad.body) == (2, 2, PAGES[4][-1])
    every = {r.extract_id: tuple(r)[2:] for r in ingest.page_completeness(spark, root).collect()}
    assert every == {1: (3, 2, 0, 3, 3, True), 2: (4, 2, 1, 2, 2, False), 3: (2, 1, 0, 2, 1, False), 4: (0, 1, 0, 0, 0, True)}
    assert sorted(r.extract_id for r in ingest.incomplete_extracts(spark, root).collect()) == [2, 3]


def test_history_from_pages(spark, root, tmp_path):
    day, store = dt.date(2024, 7, 1), str(tmp_path / "store")
    got = snapshot_jobs.refresh_history_from_pages(spark, root, day, store).collect()
    # Pages carry no priority, so only rules without a text over it can run.
    assert [(r.efficiency_id, r.config_id, r.average, r.issue_keys, r.snapshot_date) for r in got] == [
        (1, 1, 10, "A-1|A-2|A-3|A-4|A-5|A-6|A-6", day)]
    with pytest.raises(SnapshotConflict):
        snapshot_jobs.refresh_history_from_pages(spark, root, day, store)
