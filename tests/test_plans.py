"""Plan shape and cross-query consistency of the calculation."""

import contextlib
import io

from cadence.plans import calculation as C
from cadence.plans import reports
from cadence.sources.tables import Tables
from tests import builders as B


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _issue_scans(df) -> int:
    return _plan(df).count("ReadSchema: struct<issue_key:string")


def test_rules_are_broadcast_and_no_python_udf(spark, sf001):
    plan = _plan(C.qualifying_spans(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "ReadSchema: struct<issue_key:string,project_key:string" in plan
    assert "summary" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_metrics_aggregate_partially(spark, sf001):
    plan = _plan(C.lead_time_metrics(spark, sf001))
    assert plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_silent_rules_are_exactly_the_rules_without_metrics(spark, sf001):
    rules = {r.config_id for r in Tables(spark, sf001).rules.select("config_id").collect()}
    with_metrics = {r.config_id for r in C.lead_time_metrics(spark, sf001).collect()}
    silent = {r.config_id: r.reason for r in C.silent_rules(spark, sf001).collect()}
    assert set(silent) == rules - with_metrics
    assert set(silent.values()) <= {"no_train", "no_field", "bad_text", "no_issues", "no_span"}
    funnel = {r.config_id: r for r in C.rule_funnel(spark, sf001).collect()}
    for cid, reason in silent.items():
        if reason == "no_issues":
            assert funnel[cid].in_scope == 0
        if reason == "no_span":
            assert funnel[cid].in_scope > 0 and funnel[cid].qualifying == 0
    for cid in with_metrics:
        f = funnel[cid]
        assert f.in_scope >= f.with_both >= f.parsed >= f.positive >= f.qualifying > 0


def test_one_issue_scan_however_many_texts(spark, tmp_path):
    rules = [B.rule(i, or_filter=f"priority = {i}") for i in range(1, 6)]
    root = B.write_tables(spark, str(tmp_path), release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                          lead_time_rules=rules, issues=B.EDGE_ISSUES)
    spans = C.qualifying_spans(spark, root)
    scans = [part.split("\n\n")[0] for part in _plan(spans).split(") Scan parquet")[1:]]
    assert sum("issue_key" in part for part in scans) == 1
    assert sorted(r.config_id for r in spans.where("issue_key = 'B-1'").collect()) == [3]
    assert spans.where("issue_key = 'A-2'").count() == 5  # its project and a text, but one pair a rule


def test_checking_history_works_spans_out_once(spark, sf0001):
    assert _issue_scans(reports.verify_history(spark, sf0001)) == 0  # they come from the checkpoint


def test_keys_of_a_snapshot_are_told_apart_before_they_become_rows(spark, sf0001):
    tree = _plan(reports.issue_first_seen(spark, sf0001)).split("\n\n")[0]
    assert "Aggregate" in tree.split("Generate")[1]
