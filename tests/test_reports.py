import json
import os

import pytest

from cadence.plans import ingest, reports
from cadence.plans import reports_sql as S
from tests.oracle import assert_same

ORACLES = [
    (reports.labelled_history, S.LABELLED_HISTORY_SQL),
    (reports.train_history, S.TRAIN_HISTORY_SQL),
    (reports.read_history_all_versions, S.READ_HISTORY_ALL_VERSIONS_SQL),
    (reports.latest_snapshot_per_config, S.LATEST_SNAPSHOT_PER_CONFIG_SQL),
    (reports.lead_time_trend, S.LEAD_TIME_TREND_SQL),
    (reports.history_gaps, S.HISTORY_GAPS_SQL),
    (reports.history_issue_membership, S.HISTORY_ISSUE_MEMBERSHIP_SQL),
    (reports.issue_first_seen, S.ISSUE_FIRST_SEEN_SQL),
    (reports.snapshot_issue_changes, S.SNAPSHOT_ISSUE_CHANGES_SQL),
    (reports.invalid_rows, S.INVALID_ROWS_SQL),
    (reports.orphan_rows, S.ORPHAN_ROWS_SQL),
    (reports.duplicate_keys, S.DUPLICATE_KEYS_SQL),
    (reports.repeated_issue_rows, S.REPEATED_ISSUE_ROWS_SQL),
    (ingest.page_completeness, S.PAGE_COMPLETENESS_SQL),
    (ingest.missing_pages, S.MISSING_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, root), root, sql)


def test_train_lookup_ignores_case_and_accents(spark, sf001):
    a = {r.EfficiencyID for r in reports.train_history(spark, sf001, "ART-ÉNR").collect()}
    b = {r.EfficiencyID for r in reports.train_history(spark, sf001, "art-enr").collect()}
    assert a == b and a
    assert reports.train_history(spark, sf001, "NOPE").collect() == []
    # made-up injection attempt: the lookup is a bound literal
    assert reports.train_history(spark, sf001, "x' OR '1'='1").collect() == []


def test_exports_are_json_with_nulls(spark, sf001):
    trains = json.loads(reports.export_trains_json(spark, sf001).first().json)
    ids = [a["ID"] for a in trains["arts"]]
    assert ids == sorted(ids) and len(ids) == 48
    assert all(set(a) == {"ID", "Name", "Abbreviation", "JiraProgramLevelKey",
                          "JiraTeamLevelKey"} for a in trains["arts"])
    assert any(a["Name"] is None for a in trains["arts"])
    hist = json.loads(reports.export_train_history_json(spark, sf001).first().json)
    assert isinstance(hist, list) and hist
    none = json.loads(reports.export_train_history_json(spark, sf001, "NOPE").first().json)
    assert none == []
    configs = json.loads(reports.export_configs_json(spark, sf001).first().json)["config"]
    assert [c["ConfigID"] for c in configs] == sorted(c["ConfigID"] for c in configs)
    assert "AndFilter" in configs[0] and "JiraTeamLevelKey" in configs[0]
