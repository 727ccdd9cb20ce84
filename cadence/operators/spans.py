"""From issues and rules to (rule, issue row) spans.

One scan of the issue table serves every rule: the resolved rules are a
small, size-checked broadcast joined on the project key, so the join runs
map-side and a hot project cannot skew it. Rules whose ``or_filter`` lets
issues of other projects in join on that text as well: each row lists the
texts it meets next to its project, and is paired once for each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import milestones as M
from cadence.functions import rule_text as RT
from cadence.session import broadcast_if_small

OUTCOME_MISSING = "missing"
OUTCOME_MALFORMED = "malformed"
OUTCOME_NEGATIVE = "negative"
OUTCOME_SHORT = "short"
OUTCOME_EXACT = "exactly_5"
OUTCOME_QUALIFYING = "qualifying"

_RULE_COLUMNS = ["art_id", "config_id", "program_key", "start_field_key",
                 "end_field_key", "and_idx", "or_idx", "order_idx"]


@dataclass
class RuleSet:
    """Resolved rules whose texts compiled, with the index of each text, and
    the keys of the milestones they measure."""

    rules: DataFrame
    texts: RT.CompiledTexts
    field_keys: list[str]


def prepare_rules(resolved: DataFrame, issues: DataFrame,
                  text_scope: DataFrame | None = None) -> RuleSet:
    """Check every rule text against the issue columns (or the narrower
    ``text_scope``) and number them; rules with a text that cannot run are
    left out."""
    texts = RT.compile_texts(resolved, issues if text_scope is None else text_scope)
    rules = (resolved.where(RT.texts_valid(resolved, texts))
             .withColumn("and_idx", RT.text_index(F.col("and_filter"), texts.and_texts))
             .withColumn("or_idx", RT.text_index(F.col("or_filter"), texts.or_texts))
             .withColumn("order_idx", RT.text_index(F.col("order_by"), texts.order_texts)))
    keys = (rules.select(F.explode(F.array("start_field_key", "end_field_key")).alias("key"))
            .distinct().collect())
    return RuleSet(rules.select(*_RULE_COLUMNS), texts, sorted(r.key for r in keys if r.key is not None))


def _project_match() -> Column:
    return F.upper(F.col("project_key")) == F.upper(F.col("program_key"))


def _and_ok(texts: RT.CompiledTexts) -> Column:
    return F.coalesce(RT.choose(F.col("and_idx"), texts.and_texts, F.lit(True)), F.lit(False))


def current_rows(issues: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each issue's current row: the one updated last, then
    fetched last, then with the greatest ordinal."""
    newest = F.max_by(F.struct(*columns), F.struct("updated_at", "fetched_at", "source_ordinal"))
    return issues.groupBy("issue_key").agg(newest.alias("r")).select(
        "issue_key", *[F.col("r")[c].alias(c) for c in columns if c != "issue_key"])


def with_parsed(issues: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``parsed``, the wall-clock times of the milestones under ``keys``, or
    of all. Each text is parsed once per issue row, before any join, so that
    pairs only look values up and no parse is repeated by pushdown."""
    fields = F.col("fields") if keys is None else F.map_filter("fields", lambda k, _v: k.isin(keys))
    return issues.withColumn("parsed", F.transform_values(fields, lambda _k, v: M.parse_milestone(v)))


def scoped_pairs(issues: DataFrame, ruleset: RuleSet, every_milestone: bool = False) -> DataFrame:
    """Every in-scope (rule, issue row): ``(project matches AND and_filter) OR
    or_filter``, where a null result counts as false. Repeated issue rows give
    repeated pairs; an issue that passes both ways appears once per rule.

    ``parsed`` holds the times of the milestones that rules measure, or of all
    with ``every_milestone``."""
    texts = ruleset.texts
    issues = with_parsed(issues, None if every_milestone else ruleset.field_keys)
    if not texts.or_texts:
        return issues.join(broadcast_if_small(ruleset.rules), _project_match()).where(_and_ok(texts))

    def ways(project: Column, met: list[Column]) -> Column:
        return F.explode(F.array_compact(F.array(F.concat(F.lit("project "), F.upper(project)), *met)))

    each = enumerate(texts.or_texts, start=1)
    issues = issues.withColumn("_way", ways(F.col("project_key"), [F.when(F.expr(t), f"text {j}") for j, t in each]))
    rules = ruleset.rules.withColumn("_rule_way", ways(F.col("program_key"), [F.concat(F.lit("text "), F.col("or_idx"))]))
    by_project = F.coalesce(_project_match() & _and_ok(texts), F.lit(False))
    return (issues.join(broadcast_if_small(rules), F.col("_way") == F.col("_rule_way"))
            .where(F.col("_way").startswith("project ") == by_project).drop("_way", "_rule_way"))


def with_outcomes(pairs: DataFrame, min_days: int = 5) -> DataFrame:
    """Read both milestones of each pair and classify the span.

    ``outcome`` is 'missing' when either value is absent, null or blank,
    'malformed' when either does not parse, else 'negative', 'short',
    'exactly_5' or 'qualifying' by the exact duration. ``days`` counts
    complete 24-hour periods, truncated toward zero."""
    start_raw = F.try_element_at(F.col("fields"), F.col("start_field_key"))
    end_raw = F.try_element_at(F.col("fields"), F.col("end_field_key"))
    out = (pairs.withColumn("start_raw", start_raw).withColumn("end_raw", end_raw)
           .withColumn("start_ts", F.try_element_at(F.col("parsed"), F.col("start_field_key")))
           .withColumn("end_ts", F.try_element_at(F.col("parsed"), F.col("end_field_key"))))
    d = M.elapsed(F.col("start_ts"), F.col("end_ts"))
    limit = F.make_dt_interval(F.lit(min_days))
    outcome = (
        F.when(M.is_blank(F.col("start_raw")) | M.is_blank(F.col("end_raw")), OUTCOME_MISSING)
        .when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), OUTCOME_MALFORMED)
        .when(d < F.make_dt_interval(F.lit(0)), OUTCOME_NEGATIVE)
        .when(d < limit, OUTCOME_SHORT)
        .when(d == limit, OUTCOME_EXACT)
        .otherwise(OUTCOME_QUALIFYING))
    return (out.withColumn("outcome", outcome)
            .withColumn("days", F.when(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
                                       & ~M.is_blank(F.col("start_raw")) & ~M.is_blank(F.col("end_raw")),
                                       M.whole_days(d))))


def qualifying(pairs: DataFrame, min_days: int = 5) -> DataFrame:
    """Pairs whose span is strictly longer than ``min_days``, with whole days.
    Keeps all columns so later steps can order by issue columns."""
    return with_outcomes(pairs, min_days).where(F.col("outcome") == OUTCOME_QUALIFYING)


SPAN_COLUMNS = ["art_id", "config_id", "issue_key", "source_ordinal", "start_ts", "end_ts", "days"]


def span_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("config_id", "issue_key", "source_ordinal", "outcome", "days")


def rule_funnel(outcomes: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Per rule, issue rows surviving each stage from scope to qualifying
    span; rules with no in-scope row report zeros."""
    o = F.col("outcome")
    with_both = o != OUTCOME_MISSING
    parsed = with_both & (o != OUTCOME_MALFORMED)
    positive = o.isin(OUTCOME_SHORT, OUTCOME_EXACT, OUTCOME_QUALIFYING) & (
        (F.col("end_ts") > F.col("start_ts")))
    counts = outcomes.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("in_scope"),
        F.count(F.when(with_both, 1)).alias("with_both"),
        F.count(F.when(parsed, 1)).alias("parsed"),
        F.count(F.when(positive, 1)).alias("positive"),
        F.count(F.when(o == OUTCOME_QUALIFYING, 1)).alias("qualifying"))
    rules = ruleset.rules.select("config_id")
    return (rules.join(counts, "config_id", "left")
            .select("config_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("in_scope", "with_both", "parsed", "positive",
                                             "qualifying")]))
