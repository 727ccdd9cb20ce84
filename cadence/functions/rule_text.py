"""Filters and sort orders that rules store as Spark SQL text.

A rule may carry ``and_filter`` (ANDed with its project scope), ``or_filter``
(issues matching it count from any project) and ``order_by`` (the arrival
order of its issues). Spark cannot evaluate a string column as an
expression, so the few distinct texts are gathered on the driver, checked
against the issue schema by analysis alone (no job runs), and compiled into
one CASE expression per kind. The rule table is a small dimension; the texts
it holds are bounded by it.
"""

from __future__ import annotations

import contextlib
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_COLUMNS = ("and_filter", "or_filter", "order_by")


def present(text: Column) -> Column:
    """A stored text counts when it is neither null nor all white space."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


@contextlib.contextmanager
def _quiet_analysis():
    """Rejected texts are expected here; keep their analysis errors out of
    the error log."""
    log = PySparkLogger.getLogger("SQLQueryContextLogger")
    level = log.level
    log.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        log.setLevel(level)


def filter_is_valid(issues: DataFrame, text: str) -> bool:
    """True when ``text`` is a boolean row predicate over the issue columns.
    Only errors of parsing and analysis make a text invalid; others surface."""
    try:
        with _quiet_analysis():
            probe = issues.select(F.expr(text).alias("p"))
            if not isinstance(probe.schema["p"].dataType, T.BooleanType):
                return False
            issues.where(F.expr(text)).schema  # rejects aggregates and windows
        return True
    except AnalysisException:
        return False


def sorted_by(rows: DataFrame, text: str, first: str = "", last: str = "") -> DataFrame:
    """``rows`` sorted by a stored sort list, between two fixed ones. A line
    break ends a comment that the text may close with."""
    body = "\n, ".join(x for x in (first, text.replace("{", "{{").replace("}", "}}"), last) if x)
    return rows.sparkSession.sql(f"SELECT * FROM {{rows}} ORDER BY {body}", rows=rows)


def order_is_valid(issues: DataFrame, text: str) -> bool:
    """True when ``text`` sorts the issue rows, checked in the form it runs in:
    between two other sort lists, where no LIMIT or other clause can follow it."""
    fixed = f"`{issues.columns[0]}`"
    try:
        with _quiet_analysis():
            return sorted_by(issues, text, fixed, fixed).columns == issues.columns
    except AnalysisException:
        return False


@dataclass
class CompiledTexts:
    """Distinct valid texts per kind, numbered from 1, and the invalid ones."""

    and_texts: list[str] = field(default_factory=list)
    or_texts: list[str] = field(default_factory=list)
    order_texts: list[str] = field(default_factory=list)
    invalid: set[tuple[str, str]] = field(default_factory=set)

    def texts(self, kind: str) -> list[str]:
        return {"and_filter": self.and_texts, "or_filter": self.or_texts,
                "order_by": self.order_texts}[kind]


def compile_texts(rules: DataFrame, issues: DataFrame) -> CompiledTexts:
    """Gather the distinct rule texts and check each against ``issues``."""
    rows = (rules.select(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("text")) for k in TEXT_COLUMNS
    ]).alias("t")).select(F.explode("t").alias("t")).select("t.*")
        .where(present(F.col("text"))).distinct().collect())
    out = CompiledTexts()
    for kind, text in sorted((r.kind, r.text) for r in rows):
        ok = order_is_valid(issues, text) if kind == "order_by" else filter_is_valid(issues, text)
        if ok:
            out.texts(kind).append(text)
        else:
            out.invalid.add((kind, text))
    return out


def text_index(text: Column, texts: list[str]) -> Column:
    """1-based position of a stored text among ``texts``; null when unset or
    not among them."""
    idx = F.lit(None).cast("int")
    for i, t in reversed(list(enumerate(texts, start=1))):
        idx = F.when(text == F.lit(t), F.lit(i)).otherwise(idx)
    return F.when(present(text), idx)


def texts_valid(rules: DataFrame, compiled: CompiledTexts) -> Column:
    """True for a rule whose every set text compiled."""
    ok = F.lit(True)
    for kind in TEXT_COLUMNS:
        bad = [t for k, t in compiled.invalid if k == kind]
        if bad:
            ok = ok & ~(present(F.col(kind)) & F.col(kind).isin(bad))
    return ok


def choose(index: Column, texts: list[str], default: Column) -> Column:
    """Evaluate the text at ``index`` over the current row."""
    out = default
    for i, t in reversed(list(enumerate(texts, start=1))):
        out = F.when(index == F.lit(i), F.expr(t)).otherwise(out)
    return out


def referenced_columns(issues: DataFrame, text: str) -> list[str]:
    """Issue columns a sort text reads: those without which it no longer
    analyses (analysis only, no job runs)."""
    return [c for c in issues.columns if not order_is_valid(issues.drop(c), text)]


def columns_in_filters(issues: DataFrame, texts: CompiledTexts) -> list[str]:
    """Issue columns that any filter text reads."""
    filters = [F.expr(t) for t in texts.and_texts + texts.or_texts]
    out = []
    for c in issues.columns:
        try:
            with _quiet_analysis():
                issues.drop(c).select(*filters).schema
        except AnalysisException:
            out.append(c)
    return out
