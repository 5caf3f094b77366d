"""Profiling jobs over the season feature table, and the scaled modelling tables.

They answer the questions asked before training: how balanced is the label,
what do the features look like (summary, quartiles, histograms,
correlations), is anything missing, and what scaling will the models see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import profiling as P
from cohortlab.operators.features import (apply_min_max, correlation_pairs, feature_array,
                                          fit_min_max, train_test_split)
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import define, with_ctes
from cohortlab.session import reliable_checkpoint
from cohortlab.sources.tables import overwrite_table, table_name_for

PROFILED = B.FEATURES + [B.LABEL]          # histogram and summary columns
MODELLING_FEATURES = [B.MODELLING_RENAMES.get(c, c) for c in B.FEATURES]
SPLIT_SEED = 4321
MODELLING_TABLE = "modelling_table"
TEST_SHARE = 0.3


def _features(spark: SparkSession, base_dir: str, passes: int = 1) -> DataFrame:
    """The feature table; checkpointed when the job reads it more than once.

    The checkpoint stores the (small) feature table in the shared checkpoint
    folder, so a second pass reads it back instead of re-running the feature
    build from the raw listings.
    """
    features = build_season_feature_table(Listings.from_dir(spark, base_dir))
    return reliable_checkpoint(features) if passes > 1 else features


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per postseason label, per season and over all seasons (season null)."""
    return P.class_balance(_features(spark, base_dir), B.LABEL, [B.SEASON])


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max of every feature and the label."""
    s = P.summary_statistics(_features(spark, base_dir, passes=2), PROFILED)
    return s.select("feature", "count", "mean", "stddev", "min",
                    F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"), "max")


def approx_feature_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the 60 features in one pass (rank error <= n / 10000)."""
    q = P.approx_quartiles(_features(spark, base_dir), B.FEATURES)
    return q.select("feature", F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"))


def missing_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-or-NaN count of every feature-table column."""
    return P.missing_value_audit(_features(spark, base_dir))


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins per feature and the label, empty bins included."""
    return P.histogram_bins(_features(spark, base_dir, passes=2), PROFILED, bins=10)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 60 features."""
    return correlation_pairs(_features(spark, base_dir), B.FEATURES)


def feature_long_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (season, Abb, feature, value) row per feature cell."""
    return P.unpivot_columns(_features(spark, base_dir), [B.SEASON, B.CODE], B.FEATURES)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 60 features of each team-season as one ordered array<double>."""
    ft = _features(spark, base_dir)
    return ft.select(B.SEASON, B.CODE, B.LABEL, feature_array(B.FEATURES).alias("features"))


def scaler_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of every feature over all rows, under modelling names."""
    return P.min_max_bounds(_features(spark, base_dir), B.FEATURES, MODELLING_FEATURES)


def build_modelling_table(features: DataFrame) -> DataFrame:
    """Keys and label set aside; the 60 features min-max scaled with bounds from all rows.

    The two rate columns take their modelling names (RpG, RApG).
    """
    bounds = fit_min_max(features, B.FEATURES)
    return apply_min_max(features, B.FEATURES, bounds, MODELLING_FEATURES,
                         keep=[B.SEASON, B.CODE, B.LABEL])


def modelling_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scaled modelling rows (bounds fitted on all feature rows), stored and read back.

    The rows overwrite the ``modelling_table`` catalog table, which later
    analyses read instead of repeating the feature build.
    """
    return overwrite_table(build_modelling_table(_features(spark, base_dir, passes=2)),
                           table_name_for(MODELLING_TABLE, base_dir))


def modelling_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary of the scaled modelling table: every feature's spread after scaling."""
    scaled = reliable_checkpoint(build_modelling_table(_features(spark, base_dir, passes=2)))
    s = P.summary_statistics(scaled, MODELLING_FEATURES + [B.LABEL])
    return s.select("feature", "count", "mean", "stddev", "min",
                    F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"), "max")


def build_split(features: DataFrame) -> DataFrame:
    return train_test_split(features.select(B.SEASON, B.CODE, *[c for c in features.columns
                                                              if c not in (B.SEASON, B.CODE)]),
                            [B.SEASON, B.CODE], TEST_SHARE, SPLIT_SEED)


def train_test_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team-season's split, 'train' or 'test' (70/30, seed 4321, by key hash)."""
    return build_split(_features(spark, base_dir)).select(B.SEASON, B.CODE, "split")


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (split, Post)."""
    s = build_split(_features(spark, base_dir))
    return s.groupBy("split", B.LABEL).agg(F.count(F.lit(1)).alias("rows"))


def build_train_fitted_scaling(features: DataFrame) -> DataFrame:
    """Split rows, then min-max scale all rows with bounds fitted on training rows only.

    Columns: season, Abb, split, Post and the 60 scaled features under their
    feature-table names.  Test values may fall outside [0, 1].
    """
    split = build_split(features)
    bounds = fit_min_max(split.where(F.col("split") == "train"), B.FEATURES)
    return apply_min_max(split, B.FEATURES, bounds, keep=[B.SEASON, B.CODE, "split", B.LABEL])


def train_fitted_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling rows with their split, scaled by bounds fitted on the training split."""
    return build_train_fitted_scaling(_features(spark, base_dir, passes=2))


# ------------------------------------------------------------ oracle SQL

_LONG = ("SELECT season, Abb, feature, value FROM (UNPIVOT (SELECT season, Abb, "
         + ", ".join(f"{c}::DOUBLE AS {c}" for c in PROFILED)
         + " FROM feature_table) ON " + ", ".join(PROFILED) + " INTO NAME feature VALUE value)")
define("feature_long", _LONG, ("feature_table",))
_HASH = ("(('0x' || substr(md5(concat_ws('|', '4321', season::VARCHAR, Abb)), 1, 8))::BIGINT"
         "::DOUBLE / 4294967296.0)")
define("feature_split",
       f"SELECT *, CASE WHEN {_HASH} < 0.3 THEN 'test' ELSE 'train' END AS split FROM feature_table",
       ("feature_table",))

CLASS_BALANCE_SQL = with_ctes(
    ["feature_table"],
    "SELECT season, Post, count(*)::BIGINT AS rows FROM feature_table "
    "GROUP BY GROUPING SETS ((season, Post), (Post))")
_SUMMARY_SELECT = (
    "SELECT feature, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS stddev, "
    "min(value) AS min, "
    "min(value) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1, "
    "min(value) FILTER (WHERE rn >= ceil(0.5 * n)) AS median, "
    "min(value) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3, max(value) AS max FROM "
    "(SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn, "
    "count(*) OVER (PARTITION BY feature) AS n FROM feature_long WHERE value IS NOT NULL) "
    "GROUP BY feature")
FEATURE_SUMMARY_SQL = with_ctes(["feature_long"], _SUMMARY_SELECT)
MISSING_VALUE_AUDIT_SQL = with_ctes(
    ["feature_table"],
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in ("BatAge", "R_per_G", "BA", "OBP", "SLG", "PAge", "RA_per_G",
                                       "ERA", "IP", "WHIP", "Attendance", "Payroll") else "")
        + ")::BIGINT AS missing FROM feature_table" for c in B.FEATURE_TABLE_COLUMNS))
FEATURE_HISTOGRAMS_SQL = with_ctes(
    ["feature_long"],
    "SELECT g.feature, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper, "
    "coalesce(c.rows, 0)::BIGINT AS rows FROM "
    "(SELECT feature, lo, (hi - lo) / 10.0 AS w, unnest(generate_series(1, 10)) AS bin FROM "
    " (SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
    "  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi "
    "  FROM feature_long GROUP BY feature)) g "
    "LEFT JOIN (SELECT l.feature, least(floor(10.0 * (l.value - b.lo) / (b.hi - b.lo)) + 1, 10) AS bin, "
    " count(*) AS rows FROM feature_long l JOIN "
    " (SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
    "  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi "
    "  FROM feature_long GROUP BY feature) b ON l.feature = b.feature GROUP BY 1, 2) c "
    "ON g.feature = c.feature AND g.bin = c.bin")
FEATURE_CORRELATIONS_SQL = with_ctes(
    ["feature_long"],
    "SELECT a.feature AS feature_a, b.feature AS feature_b, "
    "CASE WHEN a.feature = b.feature THEN 1.0 "
    "WHEN isnan(corr(a.value, b.value)) THEN NULL ELSE corr(a.value, b.value) END AS r "
    "FROM feature_long a JOIN feature_long b ON a.season = b.season AND a.Abb = b.Abb "
    "WHERE a.feature <> 'Post' AND b.feature <> 'Post' GROUP BY a.feature, b.feature")
FEATURE_LONG_FORM_SQL = with_ctes(
    ["feature_long"], "SELECT season, Abb, feature, value FROM feature_long WHERE feature <> 'Post'")
FEATURE_VECTORS_SQL = with_ctes(
    ["feature_table"],
    "SELECT season, Abb, Post, [" + ", ".join(f"{c}::DOUBLE" for c in B.FEATURES)
    + "] AS features FROM feature_table")
SCALER_BOUNDS_SQL = with_ctes(
    ["feature_table"],
    "\nUNION ALL\n".join(f"SELECT '{n}' AS feature, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
                         f"FROM feature_table" for c, n in zip(B.FEATURES, MODELLING_FEATURES)))


def _scaled(c: str, n: str, src: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 0.5 "
            f"ELSE ({c}::DOUBLE - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) END AS {n}")


def _bounds(src: str) -> str:
    return ("(SELECT " + ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}"
                                   for c in B.FEATURES) + f" FROM {src}) b")


MODELLING_TABLE_SQL = with_ctes(
    ["feature_table"],
    "SELECT season, Abb, Post, " + ", ".join(_scaled(c, n, "f") for c, n in zip(B.FEATURES, MODELLING_FEATURES))
    + " FROM feature_table f, " + _bounds("feature_table"))
define("modelling_rows",
       "SELECT season, Abb, Post, " + ", ".join(_scaled(c, n, "f") for c, n in zip(B.FEATURES, MODELLING_FEATURES))
       + " FROM feature_table f, " + _bounds("feature_table"), ("feature_table",))
define("modelling_long",
       "SELECT feature, value FROM (UNPIVOT (SELECT " + ", ".join(f"{c}::DOUBLE AS {c}" for c in MODELLING_FEATURES + [B.LABEL])
       + " FROM modelling_rows) ON " + ", ".join(MODELLING_FEATURES + [B.LABEL]) + " INTO NAME feature VALUE value)",
       ("modelling_rows",))
MODELLING_SUMMARY_SQL = with_ctes(["modelling_long"], _SUMMARY_SELECT.replace("feature_long", "modelling_long"))
TRAIN_TEST_SPLIT_SQL = with_ctes(["feature_split"], "SELECT season, Abb, split FROM feature_split")
SPLIT_CLASS_BALANCE_SQL = with_ctes(
    ["feature_split"], "SELECT split, Post, count(*)::BIGINT AS rows FROM feature_split GROUP BY 1, 2")
TRAIN_FITTED_SCALING_SQL = with_ctes(
    ["feature_split"],
    "SELECT season, Abb, split, Post, " + ", ".join(_scaled(c, c, "f") for c in B.FEATURES)
    + " FROM feature_split f, " + _bounds("feature_split WHERE split = 'train'"))
