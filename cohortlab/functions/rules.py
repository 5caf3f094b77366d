"""Threshold rules: inclusive bounds and a not-equal sentinel.

A rule is data (column, operator, value, output name), so a preset can be
declared as a list and turned into one aggregate.  Bounds are inclusive:
``>=`` keeps the threshold itself, ``<=`` likewise.  A null value passes no
rule.  NaN sorts above every number in Spark, so it passes ``>=`` and fails
``<=``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote

OPERATORS = (">=", "<=", "!=")


@dataclass(frozen=True)
class Rule:
    """``column op value``; ``name`` labels the count that the rule produces."""

    column: str
    op: str
    value: object
    name: str | None = None

    def __post_init__(self) -> None:
        if self.op not in OPERATORS:
            raise ValueError(f"unknown rule operator {self.op!r}; expected one of {OPERATORS}")

    def condition(self) -> Column:
        c = quote(self.column)
        v = F.lit(self.value)
        if self.op == ">=":
            return c >= v
        if self.op == "<=":
            return c <= v
        return c != v


def all_of(rules: Iterable[Rule]) -> Column:
    """Conjunction of the rules' conditions."""
    return reduce(lambda a, b: a & b, [r.condition() for r in rules])


def any_of(rules: Iterable[Rule]) -> Column:
    """Disjunction of the rules' conditions (null counts as not passing)."""
    return reduce(lambda a, b: a | b, [F.coalesce(r.condition(), F.lit(False)) for r in rules])


def filter_rule(df: DataFrame, column: str, op: str, value: object) -> DataFrame:
    """Keep the rows that pass one rule (``>=``, ``<=`` or ``!=``)."""
    return df.where(Rule(column, op, value).condition())


def keep_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep the rows that pass every rule, in one filter."""
    rules = list(rules)
    return df.where(all_of(rules)) if rules else df
