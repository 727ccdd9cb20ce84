import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.plans import calculation as C
from cadence.plans import snapshot_jobs as J
from cadence.plans.snapshots import SnapshotConflict
from cadence.sources.history_store import HistoryStore
from tests import builders as B

D1 = dt.date(2024, 5, 1)
D2 = dt.date(2024, 5, 2)


@pytest.fixture()
def edge_root(spark):
    root = tempfile.mkdtemp(prefix="cadence-snap-")
    return B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                          lead_time_rules=B.EDGE_RULES, issues=B.EDGE_ISSUES)


def _ids(df):
    return sorted(r.efficiency_id for r in df.collect())


def test_first_write_next_day_and_conflicts(spark, edge_root):
    store = tempfile.mkdtemp(prefix="cadence-store-") + "/h"
    first = J.refresh_history(spark, edge_root, D1, store)
    assert _ids(first) == [1, 2, 3, 4]
    rows = {r.config_id: r for r in first.collect()}
    assert rows[1].issue_keys == "A-9|A-2|A-4|A-8|A-3|A-1"
    assert {r.art_id for r in first.collect()} == {1}
    second = J.refresh_history(spark, edge_root, D2, store)
    assert _ids(second) == [5, 6, 7, 8]
    hs = HistoryStore(spark, store)
    assert _ids(hs.read()) == list(range(1, 9))
    with pytest.raises(SnapshotConflict):
        J.refresh_history(spark, edge_root, D2, store)
    assert _ids(hs.read()) == list(range(1, 9))
    skipped = J.save_snapshot_skip(spark, edge_root, D2, store)
    assert skipped.collect() == []
    assert _ids(hs.read()) == list(range(1, 9))


def test_upsert_replaces_only_its_keys(spark, edge_root):
    store = tempfile.mkdtemp(prefix="cadence-store-") + "/h"
    J.refresh_history(spark, edge_root, D1, store)
    J.refresh_history(spark, edge_root, D2, store)
    merged = J.upsert_snapshot_job(spark, edge_root, D2, store)
    assert _ids(merged) == [9, 10, 11, 12]
    hs = HistoryStore(spark, store)
    assert _ids(hs.read_day(D1)) == [1, 2, 3, 4]
    assert _ids(hs.read()) == [1, 2, 3, 4, 9, 10, 11, 12]


def test_ids_continue_after_legacy_and_imported_history(spark):
    root = tempfile.mkdtemp(prefix="cadence-legacy-")
    legacy = [(40, 1, 5, 9, 7, dt.date(2022, 1, 3))]
    history = [(30, 1, 1, 6, 8, 7, "A-1|A-2", "A-1", "A-2", D2),
               (31, 1, None, 6, 8, 7, None, None, None, D2)]
    B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                   lead_time_rules=B.EDGE_RULES, issues=B.EDGE_ISSUES,
                   efficiency_history=history, legacy_efficiencies=legacy)
    conflicts = J.snapshot_conflicts(spark, root, D2).collect()
    assert [(r.config_id, r.existing_ids) for r in conflicts] == [(1, [30])]
    with pytest.raises(SnapshotConflict):
        J.refresh_history(spark, root, D2)
    kept = J.save_snapshot_skip(spark, root, D2)
    assert sorted((r.config_id, r.efficiency_id) for r in kept.collect()) == [
        (2, 41), (3, 42), (4, 43)]
    merged = J.upsert_snapshot_job(spark, root, D2)
    got = sorted((r.config_id or 0, r.efficiency_id) for r in merged.collect())
    assert got[0] == (0, 31)
    assert [g[1] for g in got[1:]] == [41, 42, 43, 44]


def test_replay_matches_per_day_batches(spark):
    root = tempfile.mkdtemp(prefix="cadence-replay-")
    issues = []
    for n, row in enumerate(B.EDGE_ISSUES):
        day = 1 + (n % 3)
        issues.append(row[:11] + (B.ts(f"2024-05-0{day}T12:00:00"),) + row[12:])
    B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                   lead_time_rules=B.EDGE_RULES, issues=issues)
    store = tempfile.mkdtemp(prefix="cadence-store-") + "/h"
    out = J.replay_daily_snapshots(spark, root, dt.date(2024, 5, 1), dt.date(2024, 5, 3), store)
    got = {(r.snapshot_date, r.config_id): r for r in out.collect()}
    # each day equals the plain calculation over the rows landed by its end
    for day in (1, 2, 3):
        cut = B.write_tables(spark, tempfile.mkdtemp(prefix="cadence-cut-"),
                             release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                             lead_time_rules=B.EDGE_RULES,
                             issues=[r for r in issues if r[11].day <= day])
        for m in C.lead_time_metrics(spark, cut).collect():
            r = got[(dt.date(2024, 5, day), m.config_id)]
            assert (r.minimum, r.maximum, r.average, r.min_issue_key, r.max_issue_key,
                    r.issue_keys) == (m.minimum, m.maximum, m.average, m.min_issue_key,
                                      m.max_issue_key, "|".join(m.issues))
    ids = [r.efficiency_id for r in out.orderBy("snapshot_date", "config_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    again = J.replay_daily_snapshots(spark, root, dt.date(2024, 5, 1), dt.date(2024, 5, 3), store)
    assert again.collect() == []
    assert HistoryStore(spark, store).read().where(F.col("config_id").isNotNull()).count() == len(ids)
