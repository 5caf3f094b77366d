"""Reduce a fetch log to current rows.

A listing is a log of fetches: exact repeats occur, and a later re-fetch of the
same listing row (same key, later ``fetched_at``) supersedes the earlier one.
The current row of a key is its version with the greatest ``fetched_at``.

The reduction is one aggregate per key.  Spark runs it with a partial (map-side)
aggregate before the shuffle, so a key whose copies make up a large share of
the input is collapsed inside each map task instead of landing whole on one
reducer.  Numbers take one ``max_by`` each, which Spark keeps in a hash table;
with text among the values they travel as one struct, which it has to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import quote

_PACKED = "__current"
_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType)


def current_rows(df: DataFrame, keys: Sequence[str], order_col: str = "fetched_at",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the version with the greatest ``order_col``.

    ``columns`` limits the carried values to what the caller needs, which keeps
    the scan and the shuffle narrow; by default every column is kept, in the
    input's order.  Rows equal in key and ``order_col`` are copies, so ties are
    harmless.
    """
    keys = list(keys)
    wanted = list(df.columns) if columns is None else list(columns)
    values = [c for c in wanted if c not in keys]
    by_key = df.groupBy(*[quote(k) for k in keys])
    if not values:
        return by_key.agg(F.count(F.lit(1))).select(*[quote(c) for c in wanted])
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in values):
        return by_key.agg(*[F.max_by(quote(c), quote(order_col)).alias(c) for c in values]).select(
            *[quote(c) for c in wanted])
    carried = values if order_col in values else values + [order_col]
    packed = F.struct(*[quote(c) for c in carried])
    reduced = by_key.agg(F.max_by(packed, quote(order_col)).alias(_PACKED))
    return reduced.select(*[quote(c) if c in keys else F.col(f"{_PACKED}.`{c}`").alias(c)
                            for c in wanted])
