"""Joins, unions and ordering over lists of tables.

All joins are equi-joins on a list of same-named key columns, so a period
column such as ``season`` can take part in every key.  Join strategy is left
to Spark: adaptive execution turns a join into a broadcast join only when the
runtime size of one side is under the broadcast threshold, and otherwise keeps
a shuffle join, so no side is ever broadcast on an unproven size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from cohortlab.functions.columns import fill_numeric_nulls, quote

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")


def join_many(tables: Sequence[DataFrame], keys: Sequence[str], how: str = "inner",
              fill_zero: bool = False) -> DataFrame:
    """Left fold of ``tables`` with one join type; optionally zero-fill numeric gaps.

    Keys are never filled.  Any number of tables is accepted; one table is
    returned as is.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    if not tables:
        raise ValueError("join_many needs at least one table")
    keys = list(keys)
    out = reduce(lambda a, b: a.join(b, keys, how), tables)
    return fill_numeric_nulls(out, keys=keys) if fill_zero else out


def join_inner_many(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join of all tables: a key missing from any one table is lost."""
    return join_many(tables, keys, "inner")


def join_outer_many_fill(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of all tables; numeric gaps become 0, keys and text stay as they are."""
    return join_many(tables, keys, "full", fill_zero=True)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the keys, where null equals null; the keys appear once, as in ``left``."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(Column.__and__, [quote(k).eqNullSafe(quote(f"__right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"__right_{k}" for k in keys])


def union_many(tables: Sequence[DataFrame], by_name: bool = True,
               allow_missing: bool = False) -> DataFrame:
    """UNION ALL of any number of tables; duplicates stay.

    By default columns are aligned by name, so batches with reordered columns
    still line up; ``by_name=False`` gives the positional union.
    """
    if not tables:
        raise ValueError("union_many needs at least one table")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), tables)
    return reduce(lambda a, b: a.union(b), tables)


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending order on the keys, nulls first."""
    return df.orderBy(*[quote(k).asc_nulls_first() for k in keys])


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    return sort_by_key(df, keys).limit(n)
