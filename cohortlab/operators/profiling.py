"""Profiling operators: summaries, quantiles, missing values, histograms, correlations, reshaping.

Wide statistics are computed in one aggregate over the wide table (one
expression per column), so each costs one pass with map-side combining and a
one-row shuffle; ``stack`` then turns the wide result row into one row per
column.  Bounds needed by a second pass (histogram edges, scaling) come from
one aggregate whose result has two numbers per column; that is collected,
since it never grows with the rows, and used as literals in the second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import quote
from cohortlab.session import reliable_checkpoint

_FLOATS = (T.FloatType, T.DoubleType)


def _stack(wide: DataFrame, label: str, names: Sequence[str], groups: Sequence[Sequence[str]],
           out: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per name: ``label`` = name, then ``out`` columns."""
    args = ", ".join(f"'{n}', " + ", ".join(f"`{c}`" for c in cols) for n, cols in zip(names, groups))
    return wide.selectExpr(f"stack({len(names)}, {args}) AS ({label}, {', '.join(out)})")


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by..., label) and per label overall, in one pass with grouping sets.

    The overall rows of a label value appear with null ``by`` columns.
    """
    by = list(by)
    cols = [quote(b) for b in by] + [quote(label)]
    return (df.groupingSets([cols, [quote(label)]], *cols)
              .agg(F.count(F.lit(1)).alias("rows")))


def missing_value_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, rows whose value is null, or NaN for floating columns."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]

    def missing(f: T.StructField) -> Column:
        c = quote(f.name)
        return (c.isNull() | F.isnan(c)) if isinstance(f.dataType, _FLOATS) else c.isNull()
    wide = df.agg(*[F.count_if(missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    return _stack(wide, "column_name", [f.name for f in fields],
                  [[f"m{i}"] for i in range(len(fields))], ["missing"])


def min_max_bounds(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Per column, minimum and maximum as double (one aggregate)."""
    names = list(names or columns)
    wide = df.agg(*[agg(quote(c)).cast("double").alias(f"{p}{i}")
                    for i, c in enumerate(columns) for p, agg in (("lo", F.min), ("hi", F.max))])
    return _stack(wide, "feature", names, [[f"lo{i}", f"hi{i}"] for i in range(len(columns))],
                  ["min", "max"])


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quantiles of every column in one pass (Greenwald-Khanna sketches).

    Each returned value is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    probs = list(probabilities)
    wide = df.agg(*[F.percentile_approx(quote(c).cast("double"), probs, accuracy).alias(f"a{i}")
                    for i, c in enumerate(columns)])
    flat = wide.select(*[F.col(f"a{i}")[j].alias(f"a{i}_{j}")
                         for i in range(len(columns)) for j in range(len(probs))])
    return _stack(flat, "feature", columns,
                  [[f"a{i}_{j}" for j in range(len(probs))] for i in range(len(columns))],
                  [f"p{j}" for j in range(len(probs))])


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name: str = "feature", value: str = "value", cast: str = "double") -> DataFrame:
    """Wide to long: one (ids..., name, value) row per cell, values cast to one type."""
    cast_df = df.select(*[quote(i) for i in ids], *[quote(c).cast(cast).alias(c) for c in columns])
    return cast_df.unpivot(list(ids), list(columns), name, value)


def sorted_concat(value: str, count: str) -> Column:
    """Aggregate: the group's values in ascending order, each repeated ``count`` times, joined.

    Used after counting each distinct value per group, so the collected list
    holds distinct values, not every row of a hot group.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col(count).alias("n"))))
    return F.array_join(F.transform(pairs, lambda p: F.repeat(p["v"], p["n"].cast("int"))), "")


def pivot_concat(df: DataFrame, row: str, column: str, value: str,
                 values: Sequence[object] | None = None, empty: str = "") -> DataFrame:
    """Long to wide; colliding values are sorted and concatenated, empty cells become ``empty``.

    Each (row, column, value) is counted first, with a map-side combine, so a
    cell that many rows share costs one collected entry per distinct value.
    Null values keep their row in the output but add no text.
    """
    counted = (df.groupBy(quote(row), quote(column), quote(value).cast("string").alias("__v"))
                 .agg(F.count(F.lit(1)).alias("__n")))
    grouped = counted.groupBy(quote(row))
    pivoted = (grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column))
    wide = pivoted.agg(sorted_concat("__v", "__n"))
    return wide.select(quote(row), *[F.coalesce(quote(str(c)), F.lit(empty)).alias(str(c))
                                     for c in wide.columns if c != row])


def transpose(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Swap rows and columns: one row per column of ``df``, one column per ``label`` value."""
    long = unpivot_columns(df, [label], columns, "__column", "__value", cast="string")
    return pivot_concat(long, "__column", label, "__value").withColumnRenamed("__column", label)


def running_total(df: DataFrame, group: str, order: str, weight: str | Sequence[str], output: str | Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``output`` = sum of ``weight`` over rows of the same group with ``order`` <= this row's.

    Several weights, none of them negative, take one output each.  (group, order) must be unique, e.g. after a groupBy on both.  Distributed
    prefix sum, no group held by one task: rows are range-partitioned on
    (group, order), summed cumulatively inside each range partition, and the
    per-partition totals (a table of at most partitions x groups rows) give
    each partition's offset.
    """
    spark = df.sparkSession
    weights = [weight] if isinstance(weight, str) else list(weight)
    outputs = [output] if isinstance(output, str) else list(output)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, order).withColumn("__pid", F.spark_partition_id())
    so_far = (Window.partitionBy("__pid", group).orderBy(order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__cum{i}": F.sum(w).over(so_far) for i, w in enumerate(weights)})
    # Both uses below must see the same partition ids.  A second range exchange would draw its
    # own boundaries, so the rows are stored once with their partition's number.
    local = reliable_checkpoint(local)
    totals = local.groupBy("__pid", group).agg(*[F.max(f"__cum{i}").alias(f"__part{i}") for i in range(len(weights))])
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", group, *[F.coalesce(F.sum(f"__part{i}").over(before), F.lit(0)).alias(f"__offset{i}")
                                              for i in range(len(weights))])
    return (local.join(F.broadcast(offsets), ["__pid", group])
                 .withColumns({o: F.col(f"__cum{i}") + F.col(f"__offset{i}") for i, o in enumerate(outputs)})
                 .drop("__pid", *[f"__{part}{i}" for part in ("cum", "offset") for i in range(len(weights))]))


def exact_quantiles(long: DataFrame, group: str, value: str,
                    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                    partitions: int | None = None) -> DataFrame:
    """Exact lower quantiles per group: the smallest v with at least p x n values <= v.

    Distinct values are counted, given global ranks by :func:`running_total`,
    and the value whose rank range covers ceil(p x n) is picked per group.
    """
    counted = (long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
                   .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_total(counted, group, value, "__c", "__rank", partitions)
    sizes = counted.groupBy(group).agg(F.sum("__c").alias("__n"))
    targets = sizes.select(group, F.posexplode(F.array(*[F.ceil(F.lit(p) * F.col("__n"))
                                                          for p in probabilities])).alias("__j", "__k"))
    hits = (ranked.join(F.broadcast(targets), [group])
                  .where((F.col("__rank") - F.col("__c") < F.col("__k")) & (F.col("__k") <= F.col("__rank"))))
    wide = hits.groupBy(group).pivot("__j", list(range(len(probabilities)))).agg(F.first(value))
    return wide.select(group, *[F.col(str(j)).alias(f"p{j}") for j in range(len(probabilities))])


def summary_statistics(df: DataFrame, columns: Sequence[str],
                       probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: count, mean, sample stddev, min, exact lower quartiles, max (as double)."""
    wide = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.count(quote(c)).alias(f"n{i}"), F.avg(quote(c).cast("double")).alias(f"mu{i}"),
        F.stddev_samp(quote(c).cast("double")).alias(f"sd{i}"),
        F.min(quote(c)).cast("double").alias(f"lo{i}"), F.max(quote(c)).cast("double").alias(f"hi{i}"))])
    moments = _stack(wide, "feature", columns,
                     [[f"n{i}", f"mu{i}", f"sd{i}", f"lo{i}", f"hi{i}"] for i in range(len(columns))],
                     ["count", "mean", "stddev", "min", "max"])
    quart = exact_quantiles(unpivot_columns(df, [], columns), "feature", "value", probabilities)
    return moments.join(quart, ["feature"], "left")


def column_bounds(df: DataFrame, columns: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """(min, max) of every column as doubles, from one aggregate.

    The result has two numbers per column, so it is collected; it never grows
    with the rows.
    """
    row = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.min(quote(c)).cast("double").alias(f"lo{i}"),
        F.max(quote(c)).cast("double").alias(f"hi{i}"))]).head()
    return [(row[f"lo{i}"], row[f"hi{i}"]) for i in range(len(columns))]


def histogram_bins(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per column, empty bins included, the maximum in the last bin.

    lo and hi are the column's min and max (widened by 0.5 each way when equal).
    A value x falls in bin floor(bins * (x - lo) / (hi - lo)) + 1, capped at
    ``bins``.  One aggregate finds every column's bounds; a second pass
    computes each row's bin per column and counts (column, bin) cells with a
    map-side combine, so the shuffle carries at most columns x bins rows per
    task; empty bins come from a small generated grid.
    """
    spark = df.sparkSession
    edges = []
    for lo0, hi0 in column_bounds(df, columns):
        if lo0 is None:
            edges.append((None, None))
        elif lo0 == hi0:
            edges.append((lo0 - 0.5, hi0 + 0.5))
        else:
            edges.append((lo0, hi0))
    binned = df.select(*[
        (F.least(F.floor(F.lit(float(bins)) * (quote(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)) + 1,
                 F.lit(bins)) if lo is not None else F.lit(None).cast("bigint")).alias(f"b{i}")
        for i, (c, (lo, hi)) in enumerate(zip(columns, edges))])
    pairs = ", ".join(f"'{c}', b{i}" for i, c in enumerate(columns))
    counts = (binned.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, bin)")
                    .where(F.col("bin").isNotNull())
                    .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("rows")))
    geometry = spark.createDataFrame(
        [(c, lo, None if lo is None else (hi - lo) / float(bins)) for c, (lo, hi) in zip(columns, edges)],
        "feature string, lo double, w double")
    grid = geometry.select("feature", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["feature", "bin"], "left")
                .select("feature", F.col("bin").cast("int").alias("bin"),
                        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
