"""Model inputs: vectors, min-max scaling, correlation and a repeatable split.

Scaling is fitted with one aggregate (min and max of every column, two
numbers per column, collected) and applied with one projection, instead
of one assembler and one scaler per column.  The train/test split and the
cross-validation folds are pure functions of a seed and the row key, so they
do not change with partitioning, row order or the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import quote

FEATURES_VECTOR = "features"


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = FEATURES_VECTOR,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Pack ``columns`` into one ML vector, in order; ``keep`` lists columns carried beside it.

    Nulls are rejected by the assembler, so fill or filter them first.
    """
    assembler = VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")
    out = assembler.transform(df)
    return out.select(*(list(keep) if keep is not None else df.columns), output)


def feature_array(columns: Sequence[str]) -> Column:
    """The columns as one ``array<double>``, in order."""
    return F.array(*[quote(c).cast("double") for c in columns])


def vector_to_columns(df: DataFrame, vector: str, names: Sequence[str]) -> DataFrame:
    """Unpack a vector column into named double columns (native, no Python UDF)."""
    arr = vector_to_array(F.col(vector))
    return df.select(*[c for c in df.columns if c != vector],
                     *[arr[i].alias(n) for i, n in enumerate(names)])


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """Fitted scaler: (min, max) of every column from one aggregate (two numbers per column)."""
    from cohortlab.operators.profiling import column_bounds
    return column_bounds(df, columns)


def apply_min_max(df: DataFrame, columns: Sequence[str], bounds: Sequence[tuple[float | None, float | None]],
                  names: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column gives 0.5; nulls stay null.

    Values outside the fitted range (test rows) fall outside [0, 1].
    """
    names = list(names or columns)
    scaled = []
    for c, n, (lo, hi) in zip(columns, names, bounds):
        x = quote(c).cast("double")
        if lo is None:
            expr = F.lit(None).cast("double")
        elif hi == lo:
            expr = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.5))
        else:
            expr = (x - F.lit(lo)) / F.lit(hi - lo)
        scaled.append(expr.alias(n))
    return df.select(*[quote(k) for k in keep], *scaled)


def hash_fraction(seed: int, keys: Sequence[str]) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(seed | key...), stable everywhere."""
    text = F.concat_ws("|", F.lit(str(seed)), *[quote(k).cast("string") for k in keys])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


def train_test_split(df: DataFrame, keys: Sequence[str], test_share: float = 0.3,
                     seed: int = 4321, column: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for a seeded ``test_share`` of rows, else 'train'.

    Not stratified.  The assignment depends only on the seed and the key.
    """
    return df.withColumn(column, F.when(hash_fraction(seed, keys) < F.lit(test_share), F.lit("test"))
                                  .otherwise(F.lit("train")))


def assign_folds(df: DataFrame, keys: Sequence[str], folds: int, seed: int,
                 column: str = "fold") -> DataFrame:
    """Add an integer fold 0..folds-1 from a seeded hash of the key."""
    return df.withColumn(column, F.floor(hash_fraction(seed, keys) * F.lit(folds)).cast("int"))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns as (feature_a, feature_b, r).

    The Gramian is aggregated across executors; only the columns x columns
    matrix reaches the driver.  r is 1 on the diagonal and null where either
    column is constant.
    """
    spark = df.sparkSession
    vec = assemble_features(df.na.drop(subset=list(columns)), columns, "__v", keep=[])
    ends = df.na.drop(subset=list(columns)).agg(*[
        (F.min(quote(c)) == F.max(quote(c))).alias(f"c{i}") for i, c in enumerate(columns)]).head()
    matrix = Correlation.corr(vec, "__v", "pearson").head()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = float(matrix[i][j])
            rows.append((a, b, 1.0 if i == j else (None if ends[i] or ends[j] or v != v else v)))
    schema = T.StructType([T.StructField("feature_a", T.StringType()),
                           T.StructField("feature_b", T.StringType()),
                           T.StructField("r", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
