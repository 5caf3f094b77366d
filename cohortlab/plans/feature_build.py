"""The season feature build: seven listings -> one feature row per team and season.

Steps (all lazy, one plan for every season at once):

1. Reduce each listing to current rows (latest fetch per listing key).
2. Players: keep eligible members (enough volume, no season-total rows) and
   count, per team code and season, how many pass each of twenty rules.  The
   ten batting rules are one aggregate and the ten pitching rules another.
3. Teams: prune and prefix the team statistics, parse attendance and payroll
   text into numbers, encode the Y/N postseason flag as a 0/1 label, and
   inner-join the five team inputs on (season, team name).
4. Full outer join of the team rows and the member counts on (season, code),
   with zero fill of numbers.  A code seen only in player listings becomes an
   orphan row with a null team name, zero statistics and label 0.

Because ``season`` is part of every key, the plan's size does not grow with
the number of seasons: six joins and two member aggregates in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import binary_label, parse_currency, parse_grouped_number
from cohortlab.functions.rules import Rule, keep_rows
from cohortlab.operators.combine import join_many
from cohortlab.operators.counting import threshold_counts
from cohortlab.plans import baseball as B
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import define, with_ctes

KEY_TEAM = [B.SEASON, B.TEAM]
KEY_CODE = [B.SEASON, B.CODE]


# ---------------------------------------------------------------- members

def _rule_columns(eligibility: list[Rule], rules: list[Rule]) -> list[str]:
    """The team key and the columns that the rules read: all that a count needs."""
    return list(dict.fromkeys([*KEY_TEAM, *[r.column for r in [*eligibility, *rules]]]))


def build_eligible_batters(listings: Listings, columns: list[str] = B.PLAYER_BATTING_KEPT) -> DataFrame:
    """Current batting rows with PA >= 100, without season-total rows; Tm renamed Abb."""
    cur = listings.current("player_batting", columns)
    return (keep_rows(cur, B.BATTER_ELIGIBILITY)
            .select(*columns)
            .withColumnRenamed(B.TEAM, B.CODE))


def build_eligible_pitchers(listings: Listings, columns: list[str] = B.PLAYER_PITCHING_KEPT) -> DataFrame:
    """Current pitching rows with IP >= 70 (as stored), without season-total rows."""
    cur = listings.current("player_pitching", columns)
    return (keep_rows(cur, B.PITCHER_ELIGIBILITY)
            .select(*columns)
            .withColumnRenamed(B.TEAM, B.CODE))


def build_batting_counts(listings: Listings) -> DataFrame:
    members = build_eligible_batters(listings, _rule_columns(B.BATTER_ELIGIBILITY, B.BATTING_RULES))
    return threshold_counts(members, KEY_CODE, B.BATTING_RULES)


def build_pitching_counts(listings: Listings) -> DataFrame:
    members = build_eligible_pitchers(listings, _rule_columns(B.PITCHER_ELIGIBILITY, B.PITCHING_RULES))
    return threshold_counts(members, KEY_CODE, B.PITCHING_RULES)


def build_member_counts(listings: Listings) -> DataFrame:
    """Batting and pitching counts side by side; a side without a row counts 0.

    Both aggregates come out hash-partitioned on (season, Abb), so the full
    outer join between them needs no further shuffle.
    """
    return join_many([build_batting_counts(listings), build_pitching_counts(listings)],
                     KEY_CODE, "full", fill_zero=True)


def build_home_run_hitters(listings: Listings) -> DataFrame:
    members = build_eligible_batters(listings, _rule_columns(B.BATTER_ELIGIBILITY, [B.HOME_RUN_RULE]))
    return threshold_counts(members, KEY_CODE, [B.HOME_RUN_RULE])


# ------------------------------------------------------------------ teams

def build_postseason_labels(listings: Listings) -> DataFrame:
    """(season, Tm, Abb, Post): Post = 1 exactly when the flag is 'Y'."""
    cur = listings.current("postseason", ["Abb", "Postseason"])
    return binary_label(cur.select(B.SEASON, B.TEAM, B.CODE, "Postseason"), "Postseason", B.LABEL)


def build_team_batting_features(listings: Listings) -> DataFrame:
    cur = listings.current("team_batting", B.TEAM_BATTING_KEPT)
    return cur.select(*KEY_TEAM, *[F.col(c).alias(n) for c, n in
                                   zip(B.TEAM_BATTING_KEPT, B.TEAM_BATTING_FEATURES)])


def build_team_pitching_features(listings: Listings) -> DataFrame:
    cur = listings.current("team_pitching", B.TEAM_PITCHING_KEPT)
    return cur.select(*KEY_TEAM, *[F.col(c).alias(n) for c, n in
                                   zip(B.TEAM_PITCHING_KEPT, B.TEAM_PITCHING_FEATURES)])


def build_team_fielding_features(listings: Listings) -> DataFrame:
    return listings.current("team_fielding", B.TEAM_FIELDING_KEPT).select(*KEY_TEAM, *B.TEAM_FIELDING_KEPT)


def build_team_money(listings: Listings) -> DataFrame:
    """Attendance and payroll text as exact numbers; unreadable text gives null."""
    cur = listings.current("team_misc", [B.ATTENDANCE_TEXT, B.PAYROLL_TEXT])
    return cur.select(*KEY_TEAM,
                      parse_grouped_number(B.ATTENDANCE_TEXT).alias("Attendance"),
                      parse_currency(B.PAYROLL_TEXT).alias("Payroll"))


def build_team_stat_join(listings: Listings) -> DataFrame:
    """Inner join of the four team inputs and the labels on exact (season, Tm)."""
    joined = join_many([build_team_batting_features(listings),
                        build_team_pitching_features(listings),
                        build_team_fielding_features(listings),
                        build_team_money(listings),
                        build_postseason_labels(listings)], KEY_TEAM, "inner")
    return joined.select(*KEY_TEAM, B.CODE, *B.TEAM_BATTING_FEATURES, *B.TEAM_PITCHING_FEATURES,
                         *B.TEAM_FIELDING_KEPT, *B.MONEY_FEATURES, B.LABEL)


def build_team_left_fold(listings: Listings) -> DataFrame:
    """Every labelled team-season, with statistics attached by left joins and zero-filled."""
    joined = join_many([build_postseason_labels(listings),
                        build_team_batting_features(listings).select(*KEY_TEAM, "bR"),
                        build_team_pitching_features(listings).select(*KEY_TEAM, "pR"),
                        build_team_fielding_features(listings),
                        build_team_money(listings)], KEY_TEAM, "left", fill_zero=True)
    return joined.select(*KEY_TEAM, B.CODE, B.LABEL, "bR", "pR", "E", "DP", "Attendance", "Payroll")


def build_team_counts_with_label(listings: Listings) -> DataFrame:
    labels = build_postseason_labels(listings).select(*KEY_CODE, B.LABEL)
    joined = join_many([build_batting_counts(listings), labels], KEY_CODE, "full", fill_zero=True)
    return joined.select(*KEY_CODE, *B.BATTING_COUNTS, B.LABEL)


def build_season_feature_table(listings: Listings) -> DataFrame:
    """One row per (season, Abb): 60 features, the team name and the 0/1 label."""
    listings.open_all()
    joined = join_many([build_team_stat_join(listings), build_member_counts(listings)],
                       KEY_CODE, "full", fill_zero=True)
    return joined.select(*B.FEATURE_TABLE_COLUMNS)


# ------------------------------------------------------------------- jobs

def eligible_batters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batters counted towards team features: current rows, PA >= 100, no TOT rows."""
    return build_eligible_batters(Listings.from_dir(spark, base_dir))


def eligible_pitchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitchers counted towards team features: current rows, IP >= 70, no TOT rows."""
    return build_eligible_pitchers(Listings.from_dir(spark, base_dir))


def batting_threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (season, Abb), eligible batters passing each of the ten batting rules."""
    return build_batting_counts(Listings.from_dir(spark, base_dir))


def pitching_threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (season, Abb), eligible pitchers passing each of the ten pitching rules."""
    return build_pitching_counts(Listings.from_dir(spark, base_dir))


def member_counts_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting and pitching counts side by side, zero where one side has no row."""
    return build_member_counts(Listings.from_dir(spark, base_dir))


def home_run_hitters_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (season, Abb), eligible batters with at least 25 home runs; teams with none absent."""
    return build_home_run_hitters(Listings.from_dir(spark, base_dir))


def postseason_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postseason flag as a 0/1 label per (season, Tm), with the team code."""
    return build_postseason_labels(Listings.from_dir(spark, base_dir))


def team_batting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eighteen team-batting features per (season, Tm)."""
    return build_team_batting_features(Listings.from_dir(spark, base_dir))


def team_pitching_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eighteen team-pitching features per (season, Tm)."""
    return build_team_pitching_features(Listings.from_dir(spark, base_dir))


def team_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance and payroll as numbers per (season, Tm)."""
    return build_team_money(Listings.from_dir(spark, base_dir))


def team_stat_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-seasons present in all four team listings and the labels."""
    return build_team_stat_join(Listings.from_dir(spark, base_dir))


def team_left_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled team-season with zero-filled statistics from left joins."""
    return build_team_left_fold(Listings.from_dir(spark, base_dir))


def team_counts_with_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting counts and the postseason label per (season, Abb)."""
    return build_team_counts_with_label(Listings.from_dir(spark, base_dir))


def season_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 64-column feature table: keys, 60 features and the label."""
    return build_season_feature_table(Listings.from_dir(spark, base_dir))


# ------------------------------------------------------------ oracle SQL

def _cols(names: list[str]) -> str:
    return ", ".join(names)


def _renamed(kept: list[str], names: list[str]) -> str:
    return ", ".join(c if c == n else f"{c} AS {n}" for c, n in zip(kept, names))


def _count_filters(rules) -> str:
    def cmp(r):
        return f"{r.column} {'<>' if r.op == '!=' else r.op} {r.value}"
    return ",\n  ".join(f"count(*) FILTER (WHERE {cmp(r)})::BIGINT AS {r.name}" for r in rules)


_BAT_OUT = ["season", "Name_additional", "Rk", "Name", "Tm AS Abb"] + B.PLAYER_BATTING_KEPT[5:]
_PIT_OUT = ["season", "Name_additional", "Rk", "Name", "Tm AS Abb"] + B.PLAYER_PITCHING_KEPT[5:]
_DOUBLE_TEAM = {"BatAge", "R_per_G", "BA", "OBP", "SLG", "PAge", "RA_per_G", "ERA", "IP", "WHIP",
                "Attendance", "Payroll"}


def _zero(expr: str, name: str, double: bool) -> str:
    if double:
        return f"coalesce(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, 0) AS {name}"
    return f"coalesce({expr}, 0) AS {name}"


define("eligible_batters",
       f"SELECT {_cols(_BAT_OUT)} FROM cur_player_batting WHERE PA >= 100 AND Tm <> 'TOT'",
       ("cur_player_batting",))
define("eligible_pitchers",
       f"SELECT {_cols(_PIT_OUT)} FROM cur_player_pitching WHERE IP >= 70 AND Tm <> 'TOT'",
       ("cur_player_pitching",))
define("batting_counts",
       f"SELECT * FROM (SELECT season, Abb,\n  {_count_filters(B.BATTING_RULES)}\n"
       f"FROM eligible_batters GROUP BY season, Abb) WHERE "
       + " + ".join(B.BATTING_COUNTS) + " > 0", ("eligible_batters",))
define("pitching_counts",
       f"SELECT * FROM (SELECT season, Abb,\n  {_count_filters(B.PITCHING_RULES)}\n"
       f"FROM eligible_pitchers GROUP BY season, Abb) WHERE "
       + " + ".join(B.PITCHING_COUNTS) + " > 0", ("eligible_pitchers",))
define("member_counts",
       "SELECT coalesce(b.season, p.season) AS season, coalesce(b.Abb, p.Abb) AS Abb, "
       + ", ".join(f"coalesce(b.{c}, 0) AS {c}" for c in B.BATTING_COUNTS) + ", "
       + ", ".join(f"coalesce(p.{c}, 0) AS {c}" for c in B.PITCHING_COUNTS)
       + "\nFROM batting_counts b FULL OUTER JOIN pitching_counts p "
         "ON b.season = p.season AND b.Abb = p.Abb",
       ("batting_counts", "pitching_counts"))
define("postseason_labels",
       "SELECT season, Tm, Abb, CASE WHEN Postseason = 'Y' THEN 1 ELSE 0 END AS Post "
       "FROM cur_postseason", ("cur_postseason",))
define("team_batting_features",
       f"SELECT season, Tm, {_renamed(B.TEAM_BATTING_KEPT, B.TEAM_BATTING_FEATURES)} "
       "FROM cur_team_batting", ("cur_team_batting",))
define("team_pitching_features",
       f"SELECT season, Tm, {_renamed(B.TEAM_PITCHING_KEPT, B.TEAM_PITCHING_FEATURES)} "
       "FROM cur_team_pitching", ("cur_team_pitching",))
define("team_fielding_features", "SELECT season, Tm, E, DP FROM cur_team_fielding",
       ("cur_team_fielding",))
define("team_money",
       "SELECT season, Tm, TRY_CAST(replace(Attendance, ',', '') AS DOUBLE) AS Attendance, "
       "TRY_CAST(regexp_replace(Est_Payroll, '[$,]', '', 'g') AS DOUBLE) AS Payroll "
       "FROM cur_team_misc", ("cur_team_misc",))
define("team_stat_join",
       f"SELECT b.season, b.Tm, l.Abb, {_cols(['b.' + c for c in B.TEAM_BATTING_FEATURES])}, "
       f"{_cols(['p.' + c for c in B.TEAM_PITCHING_FEATURES])}, f.E, f.DP, m.Attendance, "
       "m.Payroll, l.Post\nFROM team_batting_features b "
       "JOIN team_pitching_features p ON b.season = p.season AND b.Tm = p.Tm "
       "JOIN team_fielding_features f ON b.season = f.season AND b.Tm = f.Tm "
       "JOIN team_money m ON b.season = m.season AND b.Tm = m.Tm "
       "JOIN postseason_labels l ON b.season = l.season AND b.Tm = l.Tm",
       ("team_batting_features", "team_pitching_features", "team_fielding_features",
        "team_money", "postseason_labels"))
_TEAM_NUMERIC = B.TEAM_BATTING_FEATURES + B.TEAM_PITCHING_FEATURES + B.TEAM_FIELDING_KEPT + B.MONEY_FEATURES
define("feature_table",
       "SELECT coalesce(t.season, c.season) AS season, coalesce(t.Abb, c.Abb) AS Abb, t.Tm, "
       + ", ".join(_zero("t." + c, c, c in _DOUBLE_TEAM) for c in _TEAM_NUMERIC)
       + ", coalesce(t.Post, 0) AS Post, "
       + ", ".join(f"coalesce(c.{c}, 0) AS {c}" for c in B.BATTING_COUNTS + B.PITCHING_COUNTS)
       + "\nFROM team_stat_join t FULL OUTER JOIN member_counts c "
         "ON t.season = c.season AND t.Abb = c.Abb",
       ("team_stat_join", "member_counts"))

ELIGIBLE_BATTERS_SQL = with_ctes(["eligible_batters"], "SELECT * FROM eligible_batters")
ELIGIBLE_PITCHERS_SQL = with_ctes(["eligible_pitchers"], "SELECT * FROM eligible_pitchers")
BATTING_THRESHOLD_COUNTS_SQL = with_ctes(["batting_counts"], "SELECT * FROM batting_counts")
PITCHING_THRESHOLD_COUNTS_SQL = with_ctes(["pitching_counts"], "SELECT * FROM pitching_counts")
MEMBER_COUNTS_JOINED_SQL = with_ctes(["member_counts"], "SELECT * FROM member_counts")
HOME_RUN_HITTERS_SQL = with_ctes(
    ["eligible_batters"],
    "SELECT season, Abb, count(*)::BIGINT AS qbHR FROM eligible_batters WHERE HR >= 25 "
    "GROUP BY season, Abb")
POSTSEASON_LABELS_SQL = with_ctes(["postseason_labels"], "SELECT * FROM postseason_labels")
TEAM_BATTING_FEATURES_SQL = with_ctes(["team_batting_features"], "SELECT * FROM team_batting_features")
TEAM_PITCHING_FEATURES_SQL = with_ctes(["team_pitching_features"], "SELECT * FROM team_pitching_features")
TEAM_MONEY_SQL = with_ctes(["team_money"], "SELECT * FROM team_money")
TEAM_STAT_JOIN_SQL = with_ctes(["team_stat_join"], "SELECT * FROM team_stat_join")
TEAM_LEFT_FOLD_SQL = with_ctes(
    ["postseason_labels", "team_batting_features", "team_pitching_features",
     "team_fielding_features", "team_money"],
    "SELECT l.season, l.Tm, l.Abb, l.Post, coalesce(b.bR, 0) AS bR, coalesce(p.pR, 0) AS pR, "
    "coalesce(f.E, 0) AS E, coalesce(f.DP, 0) AS DP, "
    + _zero("m.Attendance", "Attendance", True) + ", " + _zero("m.Payroll", "Payroll", True)
    + "\nFROM postseason_labels l "
    "LEFT JOIN team_batting_features b ON l.season = b.season AND l.Tm = b.Tm "
    "LEFT JOIN team_pitching_features p ON l.season = p.season AND l.Tm = p.Tm "
    "LEFT JOIN team_fielding_features f ON l.season = f.season AND l.Tm = f.Tm "
    "LEFT JOIN team_money m ON l.season = m.season AND l.Tm = m.Tm")
TEAM_COUNTS_WITH_LABEL_SQL = with_ctes(
    ["batting_counts", "postseason_labels"],
    "SELECT coalesce(b.season, l.season) AS season, coalesce(b.Abb, l.Abb) AS Abb, "
    + ", ".join(f"coalesce(b.{c}, 0) AS {c}" for c in B.BATTING_COUNTS)
    + ", coalesce(l.Post, 0) AS Post\nFROM batting_counts b FULL OUTER JOIN "
      "(SELECT season, Abb, Post FROM postseason_labels) l "
      "ON b.season = l.season AND b.Abb = l.Abb")
SEASON_FEATURE_TABLE_SQL = with_ctes(["feature_table"], "SELECT * FROM feature_table")
