"""Which team statistics outside the feature table would add something to it?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import fill_numeric_nulls, parse_number, quote
from cohortlab.operators.combine import join_many
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import build_member_counts, build_team_stat_join
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import with_ctes
from cohortlab.sources.listings import VERSION_COLUMN, listing_columns

# Columns of the team listings that feed the features, or hold no single value that could.
_USED = {"team_batting": B.TEAM_BATTING_KEPT, "team_pitching": B.TEAM_PITCHING_KEPT, "team_fielding": B.TEAM_FIELDING_KEPT,
         "team_misc": [B.ATTENDANCE_TEXT, B.PAYROLL_TEXT, "Managers"]}
UNUSED = {name: [c for c, _ in listing_columns(name) if c not in [*used, B.SEASON, B.TEAM, VERSION_COLUMN]]
          for name, used in _USED.items()}


def attribute_value(column: str) -> Column:
    """A listing's column as a number: text loses its commas and percent sign, and ``3:05`` is 185 minutes."""
    if column == "Time":
        minutes = F.regexp_extract(column, r"^\s*(\d+):([0-5]\d)\s*$", 1).try_cast("double") * 60
        return minutes + F.regexp_extract(column, r":(\d\d)", 1).try_cast("double")
    if column in ("Attend_per_G", "Succ_pct"):
        return parse_number(column, ",%")
    return F.nanvl(quote(column).cast("double"), F.lit(None).cast("double"))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows where ``a`` is known, rounded to 6 decimals; null if either side is constant."""
    known = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
    return F.round(F.try_divide(F.covar_pop(a, known), F.stddev_pop(a) * F.stddev_pop(known)), 6)


def build_unused_attributes(listings: Listings) -> DataFrame:
    """One row per attribute that no feature is made of: how it goes with the label and with the closest feature."""
    listings.open_all()
    teams = fill_numeric_nulls(join_many([build_team_stat_join(listings), build_member_counts(listings)], [B.SEASON, B.CODE], "left"),
                               keys=[B.SEASON])
    for name, columns in UNUSED.items():
        current = listings.current(name, columns)
        teams = teams.join(current.select(B.SEASON, B.TEAM, *[attribute_value(c).alias(f"{name}.{c}") for c in columns]),
                           [B.SEASON, B.TEAM], "left")
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), quote(f"{name}.{c}").alias("value"))
                                for name, columns in UNUSED.items() for c in columns]))
    measured = teams.select(*B.FEATURES, B.LABEL, values).groupBy("table_name", "column_name").agg(
        F.count("value").alias("rows"), correlation("value", B.LABEL).alias("r"),
        F.array(*[F.struct(F.lit(f).alias("feature"), correlation("value", f).alias("r")) for f in sorted(B.FEATURES)]).alias("with"))
    # The features are in order of their names, so the first of equally close ones stays.
    closest = F.reduce(F.filter("with", lambda f: f["r"].isNotNull()), F.lit(None).cast("struct<feature:string,r:double>"),
                       lambda best, f: F.when(best.isNull() | (F.abs(f["r"]) > F.abs(best["r"])), f).otherwise(best))
    names = listings.spark.createDataFrame([(n, c) for n, columns in UNUSED.items() for c in columns], "table_name string, column_name string")
    return names.join(measured.withColumn("closest", closest), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "r",
        F.col("closest.feature").alias("closest_feature"), F.col("closest.r").alias("closest_r"))


def unused_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team attributes outside the feature table, with their correlation to the label and to the closest feature."""
    return build_unused_attributes(Listings.from_dir(spark, base_dir))


def _value_sql(column: str) -> str:
    if column == "Time":
        return "TRY_CAST(split_part(Time, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(Time, ':', 2) AS DOUBLE)"
    if column in ("Attend_per_G", "Succ_pct"):
        return f"TRY_CAST(regexp_replace({column}, '[,%]', '', 'g') AS DOUBLE)"
    return f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END"


_R = ("CASE WHEN stddev_pop({a}) > 0 AND stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN round(corr({a}, {b}), 6) END")
UNUSED_ATTRIBUTES_SQL = with_ctes(
    ["team_stat_join", "member_counts", "cur_team_batting", "cur_team_pitching", "cur_team_fielding", "cur_team_misc"], f"""
SELECT table_name, column_name, rows, r, CASE WHEN closest_r IS NOT NULL THEN closest_feature END AS closest_feature, closest_r FROM (
  WITH teams AS (SELECT t.season, t.Tm, t.Abb, t.Post, {", ".join(
      f"coalesce(CASE WHEN isnan({c}::DOUBLE) THEN 0 ELSE {c}::DOUBLE END, 0) AS {c}" for c in B.FEATURES)}
    FROM team_stat_join t LEFT JOIN member_counts c ON t.season = c.season AND t.Abb = c.Abb),
  features AS (UNPIVOT (SELECT season, Tm, {", ".join(B.FEATURES)} FROM teams) ON {", ".join(B.FEATURES)} INTO NAME feature VALUE x),
  attributes AS ({" UNION ALL ".join(
      f"SELECT t.season, t.Tm, t.Post, '{n}' AS table_name, '{c}' AS column_name, {_value_sql(c)} AS v "
      f"FROM (SELECT season, Tm, Post FROM teams) t LEFT JOIN cur_{n} USING (season, Tm)" for n, columns in UNUSED.items() for c in columns)}),
  near AS (SELECT table_name, column_name, feature, {_R.format(a="v", b="x")} AS fr
    FROM attributes JOIN features USING (season, Tm) GROUP BY table_name, column_name, feature)
  SELECT a.*, n.feature AS closest_feature, n.fr AS closest_r
  FROM (SELECT table_name, column_name, count(v) AS rows, {_R.format(a="v", b="Post")} AS r FROM attributes GROUP BY ALL) a
  JOIN near n USING (table_name, column_name)
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY abs(n.fr) DESC NULLS LAST, n.feature) = 1)""")
