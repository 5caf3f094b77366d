"""Projection, renaming, label encoding, number parsing and zero fill.

Caller-supplied names may contain ``/``, ``#``, ``%``, ``+``, spaces or dots
(site headers such as ``R/G`` or ``Est. Payroll``), so every name is resolved
through :func:`quote` rather than spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def quote(name: str) -> Column:
    """A column reference that survives any character in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the listed columns; names that are absent are ignored."""
    return df.drop(*list(names))


def select_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep columns in the given order; a mapping selects ``source -> alias``."""
    if isinstance(names, Mapping):
        return df.select(*[quote(src).alias(dst) for src, dst in names.items()])
    return df.select(*[quote(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def binary_label(df: DataFrame, source: str, name: str, positive: str = "Y") -> DataFrame:
    """Append ``name`` = 1 where ``source`` is exactly ``positive``, else 0 (null too).

    The source column is dropped, as the label replaces it.
    """
    label = F.when(quote(source) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(name, label).drop(source)


def is_any_of(column: str, values: Sequence) -> Column:
    """Whether the column holds one of the values, among which null is a value like any other."""
    found = F.coalesce(quote(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | quote(column).isNull() if None in values else found


def parse_grouped_number(c: Column | str) -> Column:
    """``"1,234,567"`` -> 1234567.0; null, empty or malformed text -> null."""
    return parse_number(c, ",")


def parse_currency(c: Column | str) -> Column:
    """``"$123,456,789"`` -> 123456789.0; ``""``, ``"n/a"`` or null -> null."""
    return parse_number(c, "$,")


def parse_number(c: Column | str, ignored: str) -> Column:
    """Text as a number once the characters in ``ignored`` are removed; null if it isn't a decimal number then.

    A cast alone would also read ``12d``, ``NaN`` and ``Infinity``.  The result is
    a double, which holds nine-digit values exactly.
    """
    digits = F.translate(quote(c) if isinstance(c, str) else c, ignored, "")
    return F.when(digits.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), digits.try_cast("double"))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def fill_numeric_nulls(df: DataFrame, keys: Iterable[str] = (), value: int = 0) -> DataFrame:
    """Null (and NaN) become ``value`` in numeric columns; strings and keys are untouched.

    Keys are excluded explicitly: a plain ``na.fill(0)`` would also rewrite a
    null numeric key such as ``season``.
    """
    subset = numeric_columns(df, exclude=keys)
    return df.na.fill(value, subset=subset) if subset else df
