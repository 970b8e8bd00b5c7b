"""Declarative data-quality rules, the valid/rejected split and the report.

A rule is a name, a Boolean column that is true when a row *violates* it
(never null), and a message.  The same rule list drives

* the row-level split into valid and rejected rows (``split``), where the
  rejected rows are the exact multiset complement of the valid ones, computed
  by one filter each over the same rows: no ``EXCEPT ALL``, no shuffle;
* the table-level report (``quality_report``), which evaluates every rule in
  one aggregate over one scan, however many rules there are;
* the gate (``quality_gate``), which turns the report into one pass/fail row.

Two profiles ship with the library and are deliberately different: the
streaming job rejects rows (after filling defaults), the batch job fails the
whole run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Last release year accepted by both profiles unless told otherwise.
LAST_YEAR = 2025
FIRST_YEAR = 1900


@dataclass(frozen=True)
class Rule:
    """One data-quality rule.

    ``violation`` builds a Boolean column that is true when a row breaks the
    rule; it is wrapped so that it is never null.  ``message`` is a template
    with ``{n}`` for the violation count.
    """

    name: str
    violation_of: Callable[[], Column]
    message: str = ""

    def violation(self) -> Column:
        return F.coalesce(self.violation_of(), F.lit(True))


def _c(name: str) -> Column:
    return F.col(name)


# Rule constructors -------------------------------------------------------


def not_empty(column: str, allow_null: bool = False) -> Callable[[], Column]:
    """Violated by '' (no trimming) and, unless ``allow_null``, by null."""

    def build() -> Column:
        c = _c(column)
        if allow_null:
            return c.isNotNull() & (c == F.lit(""))
        return c.isNull() | (c == F.lit(""))

    return build


def in_range(column: str, low, high, allow_null: bool = False) -> Callable[[], Column]:
    """Violated outside ``[low, high]`` (inclusive), by NaN and, unless
    ``allow_null``, by null."""

    def build() -> Column:
        c = _c(column)
        inside = F.lit(True)
        if low is not None:
            inside = inside & (c >= F.lit(low))
        if high is not None:
            inside = inside & (c <= F.lit(high))
        bad = ~inside
        if isinstance(low, float) or isinstance(high, float):
            bad = bad | F.isnan(c)
        if allow_null:
            return c.isNotNull() & bad
        return c.isNull() | bad

    return build


def has_prefix(column: str, prefix: str) -> Callable[[], Column]:
    """Violated by a present value that does not start with ``prefix``
    (case-sensitive, no trimming).  Null passes."""

    def build() -> Column:
        c = _c(column)
        return c.isNotNull() & ~c.startswith(prefix)

    return build


def matches(column: str, pattern: str) -> Callable[[], Column]:
    """Violated by a present value matching the Java regular expression
    ``pattern``.  Null passes."""

    def build() -> Column:
        c = _c(column)
        return c.isNotNull() & c.rlike(pattern)

    return build


# Profiles -----------------------------------------------------------------

#: At most nine characters on one line, optionally followed by one final line
#: break.  In Java regular expressions ``.`` stops at \n, \r, U+0085, U+2028
#: and U+2029, and ``$`` also matches before one final line break (\r\n
#: counts as one).
SHORT_TEXT_PATTERN = "^.{0,9}$"


def batch_rules(last_year: int = LAST_YEAR) -> list[Rule]:
    """The six rules of the daily batch gate, in report order, with the
    messages the gate reports."""
    return [
        Rule("title_not_empty", not_empty("title"), "{n} rows have null or empty titles."),
        Rule("rating_range", in_range("rating", 0.0, 10.0), "{n} rows have invalid ratings."),
        Rule("year_range", in_range("year", FIRST_YEAR, last_year), "{n} rows have invalid years."),
        Rule("vote_count_non_negative", in_range("vote_count", 0, None), "{n} rows have invalid vote counts."),
        Rule("image_url_prefix", has_prefix("image", "http"), "{n} rows have invalid image URLs."),
        Rule("plot_min_length", matches("plot", SHORT_TEXT_PATTERN), "{n} rows have very short plot descriptions."),
    ]


def stream_rules(last_year: int = LAST_YEAR) -> list[Rule]:
    """The streaming job's row rules, in the order rejected rows list them.

    They run after ``fill_defaults``, so a null title has already become
    'Unknown' and a missing rating 0.0 (which then fails the rating rule).
    """
    return [
        Rule("title", not_empty("title")),
        Rule("year", in_range("year", FIRST_YEAR, last_year)),
        Rule("rating", in_range("rating", 1.0, 10.0)),
        Rule("vote_count", in_range("vote_count", 0, None)),
        Rule("plot", not_empty("plot")),
        Rule("image", not_empty("image")),
    ]


# Row level ----------------------------------------------------------------


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row breaks, in rule order; empty when valid."""
    return F.array_compact(F.array(*[F.when(r.violation(), F.lit(r.name)) for r in rules]))


def is_valid(rules: Sequence[Rule]) -> Column:
    """True when a row breaks none of ``rules``; never null."""
    ok = F.lit(True)
    for r in rules:
        ok = ok & ~r.violation()
    return ok


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows (with ``failed_rules``).

    The rejected rows are exactly the rows the valid filter drops, repeats
    included, because the validity test is never null.  Both sides are
    narrow filters over the same input: no shuffle.  Persist ``df`` first
    when both sides are consumed.
    """
    valid = df.filter(is_valid(rules))
    rejected = df.withColumn("failed_rules", failed_rules(rules)).filter(F.size("failed_rules") > 0)
    return valid, rejected


# Table level ----------------------------------------------------------------


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, position, violations, passed, message.

    All rules are counted in one aggregate over one scan of ``df``.  An
    empty input gives zero violations everywhere.  ``message`` is null when
    the rule passed.
    """
    counts = df.agg(*[F.count_if(r.violation()).alias(f"_v{i}") for i, r in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(i + 1).alias("position"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
                F.lit(r.message).alias("template"),
            )
            for i, r in enumerate(rules)
        ]
    )
    report = counts.select(F.inline(entries))
    passed = F.col("violations") == 0
    message = F.when(
        ~passed,
        F.replace(F.col("template"), F.lit("{n}"), F.col("violations").cast("string")),
    )
    return report.select("rule", F.col("position").cast("int"), "violations", passed.alias("passed"), message.alias("message"))


GATE_HEADER = "Data quality check failed:"


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: passed, failed_rules (count) and the combined error text.

    The error is the header followed, for each failing rule in position
    order, by a line feed and that rule's message.  Null when passed.
    """
    failing = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.struct("position", "message"))))
    agg = report.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_rules"),
        failing.alias("_failing"),
    )
    error = F.when(
        ~F.col("passed"),
        F.concat(
            F.lit(GATE_HEADER),
            F.array_join(F.transform("_failing", lambda x: F.concat(F.lit("\n"), x["message"])), ""),
        ),
    )
    return agg.select("passed", "failed_rules", error.alias("error"))


class DataQualityError(ValueError):
    """Raised when the quality gate fails; carries the gate's error text."""


def enforce_gate(gate: DataFrame) -> None:
    """Stop the run with the gate's error text when it did not pass.

    Collects the gate's single row (never data rows).
    """
    row = gate.first()
    if row is not None and not row["passed"]:
        raise DataQualityError(row["error"])
