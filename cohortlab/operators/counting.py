"""Per-group counts of members that pass threshold rules.

All rules of a preset are evaluated in one aggregate (one ``count_if`` per
rule), so ten rules cost one shuffle rather than ten aggregates joined back
together.  Members that pass no rule are filtered out before the shuffle,
which both shrinks it and keeps the intended semantics: a group none of whose
members passes any rule is absent, not a row of zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote
from cohortlab.functions.rules import Rule, any_of


def count_members_where(df: DataFrame, keys: Sequence[str], rule: Rule) -> DataFrame:
    """Per group, how many rows pass one rule; groups with none are absent."""
    name = rule.name or f"n_{rule.column}"
    return (df.where(rule.condition())
              .groupBy(*[quote(k) for k in keys])
              .agg(F.count(F.lit(1)).alias(name)))


def threshold_counts(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Per group, one count column per rule, in rule order.

    Only groups with at least one member passing at least one rule appear.
    """
    rules = list(rules)
    aggs = [F.count_if(F.coalesce(r.condition(), F.lit(False))).alias(r.name) for r in rules]
    return (df.where(any_of(rules))
              .groupBy(*[quote(k) for k in keys])
              .agg(*aggs))
