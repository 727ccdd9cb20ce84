"""Rule-based quality filter: a table of thresholds over length, symbol,
stop-word and line figures, compiled into one Spark projection.

Everything is built-in expressions, so texts never leave the JVM and no row
moves between tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import WORD_GAP, documents, let, texts

WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "on", "as", "by",
    "der", "die", "das", "und", "ist", "nicht", "von", "zu", "den", "mit", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "est", "pour",
    "el", "los", "las", "en", "y", "por", "con", "se", "del", "una",
)


class Rule(NamedTuple):
    """A document breaks the rule when ``figure`` is outside the bounds. It is
    rejected when the weights of its broken rules reach one."""

    name: str
    figure: str
    least: float | None = None
    most: float | None = None
    weight: float = 1


#: Bounds in the range that published web-corpus filters use.
RULES = (
    Rule("length", "n_words", least=20),
    Rule("repetition", "repeat_share", most=0.3),
    Rule("word_length", "mean_word_chars", 2.5, 12),
    Rule("symbols", "symbols_per_word", most=0.1),
    # Texts in other languages hold none of the words either, so this takes a second doubt.
    Rule("stop_words", "stop_word_share", least=0.005, weight=0.75),
    Rule("some_symbols", "symbols_per_word", most=0.05, weight=0.25),
    Rule("some_repetition", "repeat_share", most=0.15, weight=0.25),
    Rule("repeated_lines", "dup_line_share", most=0.3),  # of the text, as one short line says little
    Rule("cut_lines", "ellipsis_line_share", most=0.3),
    Rule("bullets", "bullet_line_share", most=0.9),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in ``WINDOW``-word windows that the array holds
    twice or more. Sorts (hash, position) pairs, so cost is n log n."""
    n = F.size(words)
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))))

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        found = let(pairs, lambda s: F.filter(s, lambda x, k: (
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))))
        starts = F.sort_array(F.transform(found, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    # Most texts repeat nothing; a set of the hashes tells so without a sort.
    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def line_chars(lines: Column) -> Column:
    return F.length(F.array_join(lines, "")).cast("long")


def text_figures(df: DataFrame) -> DataFrame:
    """The columns of ``df`` but its ``text``, and the counts and shares of that
    text that rules refer to."""
    others = [c for c in df.columns if c != "text"]
    split = df.select(
        *others, "text",
        F.array_remove(F.split("text", WORD_GAP), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    counts = split.select(
        *others,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        line_chars(lines).alias("line_chars"),
        (line_chars(lines) - line_chars(F.array_distinct(lines))).alias("dup_line_chars"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        # The plain search spares most lines the pattern.
        F.size(F.filter(lines, lambda x: (x.contains("...") | x.contains("…"))
                        & x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis"),
        F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•‣]\s"))).alias("n_bullets"))
    per_word, per_line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counts.select(
        "*",
        (F.col("n_repeat_words") / per_word).alias("repeat_share"),
        (F.col("word_chars") / per_word).alias("mean_word_chars"),
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_stop_words") / per_word).alias("stop_word_share"),
        (F.col("dup_line_chars") / F.greatest("line_chars", F.lit(1))).alias("dup_line_share"),
        (F.col("n_ellipsis") / per_line).alias("ellipsis_line_share"),
        (F.col("n_bullets") / per_line).alias("bullet_line_share"))


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the broken rules, as one expression over the figures."""
    def breaks(r: Rule) -> Column:
        out = F.lit(False)
        if r.least is not None:
            out = out | (F.col(r.figure) < r.least)
        if r.most is not None:
            out = out | (F.col(r.figure) > r.most)
        return F.when(out, F.lit(r.name))

    return F.array_compact(F.array(*map(breaks, rules)))


def rejected(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the ``broken_rules`` weigh enough."""
    weights = F.create_map(*[F.lit(x) for r in rules for x in (r.name, float(r.weight))])
    return F.aggregate("broken_rules", F.lit(0.0), lambda a, name: a + weights[name]) >= 1


def judge_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: its figures, ``broken_rules`` and ``kept``.

    A null or empty text has no words and breaks the length rule. Repeated
    rows are judged each on their own; other columns are not read.
    """
    judged = text_figures(texts(df, id_col, text_col)).withColumn("broken_rules", broken_rules(rules))
    return judged.withColumn("kept", ~rejected(rules))


def keep_good(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` that no rules reject, as they are; a null text is
    rejected as an empty one. Rows are filtered where they lie, without a join.

    The choice is made by ``inline``: Spark would move a plain filter below
    the figures and split each text anew for every figure it names.
    """
    rows = df.select(F.struct("*").alias("row"), F.coalesce(df[text_col], F.lit("")).alias("text"))
    judged = text_figures(rows).select("row", broken_rules(rules).alias("broken_rules"))
    return judged.select(F.inline(F.when(~rejected(rules), F.array("row"))))


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Judge every document; ``base_failed`` marks those that are too short
    or mostly repetition, which no rule table may keep."""
    judged = judge_quality(documents(spark, tables_root))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken_rules")
