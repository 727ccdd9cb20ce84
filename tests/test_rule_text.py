"""Rule texts: what counts as invalid, and what must not be hidden."""

import pytest
from pyspark.errors import AnalysisException, ArithmeticException

from cadence import schemas
from cadence.functions import rule_text as RT
from cadence.plans import calculation
from cadence.streaming import metric_stream
from tests import builders as B


def test_only_texts_that_run_are_valid(spark):
    issues = spark.createDataFrame([], schemas.TABLES["issues"])
    for text, ok in (("priority", True), ("priority DESC, upper(status)", True), ("fields['a']", True),
                     ("count(1)", False), ("nothing", False), ("priority,", False),
                     ("priority LIMIT 5", False), ("priority -- newest first", True), ("priority /*", False)):
        assert RT.order_is_valid(issues, text) is ok, text
    for text, ok in (("priority = 1", True), ("priority", False), ("count(1) > 1", False), ("(", False)):
        assert RT.filter_is_valid(issues, text) is ok, text


def test_other_errors_surface(spark, monkeypatch):
    issues = spark.createDataFrame([], schemas.TABLES["issues"])
    monkeypatch.setattr(RT.F, "expr", lambda text: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        RT.filter_is_valid(issues, "priority = 1")


def test_spark_errors_keep_their_type_after_a_check(spark):
    issues = spark.createDataFrame([], schemas.TABLES["issues"])
    assert not RT.filter_is_valid(issues, "nothing = 1")
    with pytest.raises(ArithmeticException):
        spark.range(1).selectExpr("1 / id").collect()
    with pytest.raises(AnalysisException):
        spark.range(1).selectExpr("nothing")


def test_one_bad_sort_text_drops_only_its_rule(spark, tmp_path):
    rules = [B.rule(1), B.rule(2, order_by="count(1)"), B.rule(3, and_filter="\t\n")]
    root = B.write_tables(spark, str(tmp_path), release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                          lead_time_rules=rules, issues=B.EDGE_ISSUES)
    assert {r.config_id for r in calculation.lead_time_metrics(spark, root).collect()} == {1, 3}
    assert [r.config_id for r in calculation.invalid_rule_text(spark, root).collect()] == [2]


def test_sort_texts_with_a_limit_a_comment_or_a_milestone(spark, tmp_path):
    texts = ["priority LIMIT 5", "priority -- newest first", "fields['customfield_2'] DESC", "priority"]
    root = B.write_tables(spark, str(tmp_path), release_trains=[B.TRAIN_A], milestone_fields=B.FIELDS,
                          lead_time_rules=[B.rule(i, order_by=t) for i, t in enumerate(texts, 1)], issues=B.EDGE_ISSUES)
    batch = calculation.lead_time_metrics(spark, root).collect()
    assert [r.config_id for r in batch] == [2, 3, 4]  # in the order of rules
    assert batch[0].issues == batch[2].issues == ["A-2", "A-4", "A-9", "A-8", "A-3", "A-1"]
    assert batch[1].issues == ["A-8", "A-3", "A-1", "A-4", "A-9", "A-2"]
    assert [(r.config_id, r.text) for r in calculation.invalid_rule_text(spark, root).collect()] == [(1, texts[0])]
    stream = metric_stream.stream_lead_time_metrics(spark, root, str(tmp_path / "stream"))
    assert sorted(stream.collect()) == sorted(batch)
