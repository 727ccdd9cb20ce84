import os
import tempfile

import pytest

from cadence.plans import calculation as C
from cadence.plans import calculation_sql as S
from tests import builders as B
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def edge_root(spark):
    root = tempfile.mkdtemp(prefix="cadence-edge-")
    return B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                          lead_time_rules=B.EDGE_RULES, issues=B.EDGE_ISSUES)


def test_edge_metrics(spark, edge_root):
    got = {r.config_id: r for r in C.lead_time_metrics(spark, edge_root).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    expect = {
        1: (5, 10, 7, "A-9", "A-8", ["A-9", "A-2", "A-4", "A-8", "A-3", "A-1"]),
        2: (5, 6, 5, "A-2", "A-4", ["A-2", "A-4"]),
        3: (5, 30, 13, "A-2", "B-1", ["A-2", "A-4", "B-1"]),
        4: (5, 10, 7, "A-2", "A-8", ["A-2", "A-4", "A-9", "A-8", "A-3", "A-1"]),
    }
    for cid, (mn, mx, avg, lo, hi, keys) in expect.items():
        r = got[cid]
        assert (r.minimum, r.maximum, r.average, r.min_issue_key, r.max_issue_key, r.issues) == (
            mn, mx, avg, lo, hi, keys), cid


def test_edge_outcomes_and_silent(spark, edge_root):
    outcomes = {(r.config_id, r.issue_key): r.outcome
                for r in C.span_outcomes(spark, edge_root).collect()}
    assert outcomes[(1, "A-7")] == "exactly_5"
    assert outcomes[(1, "A-5")] == "negative"
    assert outcomes[(1, "A-6")] == "missing"
    silent = {r.config_id: r.reason for r in C.silent_rules(spark, edge_root).collect()}
    assert silent == {5: "no_issues"}


def test_repeated_row_counts_twice(spark):
    root = tempfile.mkdtemp(prefix="cadence-repeat-")
    issues = B.EDGE_ISSUES + [B.span_issue("A-4", "A", 11, 1, "2024-01-01T23:00:00.000+0000",
                                           "2024-01-08T01:00:00.000+0000")]
    B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                   lead_time_rules=[B.rule(2, and_filter="priority = 1")], issues=issues)
    (r,) = C.lead_time_metrics(spark, root).collect()
    assert r.issues == ["A-2", "A-4", "A-4"]
    assert r.average == (5 + 6 + 6) // 3


def test_empty_inputs_give_empty_typed_result(spark):
    root = tempfile.mkdtemp(prefix="cadence-empty-")
    B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                   lead_time_rules=B.EDGE_RULES)
    df = C.lead_time_metrics(spark, root)
    assert df.collect() == []
    assert df.columns == ["art_id", "config_id", "minimum", "maximum", "average",
                          "min_issue_key", "max_issue_key", "issues"]


def test_bad_rule_text_is_dropped(spark):
    root = tempfile.mkdtemp(prefix="cadence-badtext-")
    rules = [B.rule(1), B.rule(2, and_filter="priorty = 1"), B.rule(3, order_by="nope DESC"),
             B.rule(4, and_filter="count(1) > 0"), B.rule(5, and_filter="priority")]
    B.write_tables(spark, root, release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                   lead_time_rules=rules, issues=B.EDGE_ISSUES)
    assert [r.config_id for r in C.lead_time_metrics(spark, root).collect()] == [1]
    bad = {(r.config_id, r.column_name) for r in C.invalid_rule_text(spark, root).collect()}
    assert bad == {(2, "and_filter"), (3, "order_by"), (4, "and_filter"), (5, "and_filter")}


ORACLES = [
    ("resolved_configs", S.RESOLVED_CONFIGS_SQL),
    ("list_trains", S.LIST_TRAINS_SQL),
    ("qualifying_spans", S.QUALIFYING_SPANS_SQL),
    ("lead_time_metrics", S.LEAD_TIME_METRICS_SQL),
    ("lead_time_histogram", S.LEAD_TIME_HISTOGRAM_SQL),
    ("slowest_issues_top10", S.SLOWEST_ISSUES_TOP10_SQL),
    ("issue_rule_overlap", S.ISSUE_RULE_OVERLAP_SQL),
    ("span_outcomes", S.SPAN_OUTCOMES_SQL),
    ("rule_funnel", S.RULE_FUNNEL_SQL),
    ("normalized_milestones", S.NORMALIZED_MILESTONES_SQL),
    ("malformed_milestones", S.MALFORMED_MILESTONES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(C, name)(spark, root), root, sql)
