"""Jobs that follow players: careers over the seasons, and team totals checked against the team's players."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import quote
from cohortlab.plans import baseball as B
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import with_ctes
from cohortlab.sources.tables import table_name_for, write_sorted

PLAYER = "Name_additional"
CAREER_SUMS = ["PA", "AB", "H", "HR", "RBI"]

# Statistics of a team row that its players' rows add up to, as (listing of both, team column, player column).
TEAM_TOTALS = ([("batting", c, c) for c in B.BATTING_ADDITIVE]
               + [("pitching", c, {"cSho": "SHO"}.get(c, c)) for c in
                  ["W", "L", "CG", "cSho", "SV", "IP", "H", "R", "ER", "HR", "BB", "IBB", "SO", "HBP", "BK", "WP", "BF"]])


# ------------------------------------------------------------------ careers

def build_batter_careers(listings: Listings) -> DataFrame:
    """One row per player and season: totals of the season and of the career up to it.

    A player's rows are summed per season before the shuffle, so a career is as
    many rows as it has seasons, however many the listing holds.
    """
    rows = listings.current("player_batting", CAREER_SUMS).where(F.col(B.TEAM) != B.TOTAL_ROW)
    seasons = rows.groupBy(PLAYER, B.SEASON).agg(F.count(F.lit(1)).alias("teams"), *[F.sum(c).alias(c) for c in CAREER_SUMS])
    so_far = Window.partitionBy(PLAYER).orderBy(B.SEASON).rowsBetween(Window.unboundedPreceding, 0)
    careers = seasons.select("*", F.count(F.lit(1)).over(so_far).alias("career_seasons"),
                             *[F.sum(c).over(so_far).alias(f"career_{c}") for c in CAREER_SUMS])
    return careers.withColumn("career_BA", F.when(F.col("career_AB") != 0, F.col("career_H") / F.col("career_AB")))


def batter_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batter's seasons and career totals, stored sorted by player and season.

    The stored files don't overlap in players' codes, so one career is read from one or two of them.
    """
    return write_sorted(build_batter_careers(Listings.from_dir(spark, base_dir)), table_name_for("batter_careers", base_dir),
                        [PLAYER, B.SEASON])


BATTER_CAREERS_SQL = with_ctes(["cur_player_batting"], """
SELECT Name_additional, season, teams, PA, AB, H, HR, RBI,
  count(*) OVER w AS career_seasons, (sum(PA) OVER w)::BIGINT AS career_PA, (sum(AB) OVER w)::BIGINT AS career_AB,
  (sum(H) OVER w)::BIGINT AS career_H, (sum(HR) OVER w)::BIGINT AS career_HR, (sum(RBI) OVER w)::BIGINT AS career_RBI,
  CASE WHEN sum(AB) OVER w <> 0 THEN (sum(H) OVER w)::DOUBLE / (sum(AB) OVER w) END AS career_BA
FROM (SELECT Name_additional, season, count(*) AS teams, sum(PA)::BIGINT AS PA, sum(AB)::BIGINT AS AB, sum(H)::BIGINT AS H,
        sum(HR)::BIGINT AS HR, sum(RBI)::BIGINT AS RBI
      FROM cur_player_batting WHERE Tm <> 'TOT' GROUP BY Name_additional, season)
WINDOW w AS (PARTITION BY Name_additional ORDER BY season)""")


# -------------------------------------------------------------- team totals

def innings_in_thirds(innings: Column) -> Column:
    """Innings as published, where 10.2 is ten and two thirds, as a number of thirds: 32."""
    whole = F.floor(innings)
    return (whole * 3 + F.round((innings - whole) * 10)).cast("bigint")


def _counted(column: str) -> Column:
    return innings_in_thirds(quote(column)) if column == "IP" else quote(column)


def build_team_totals_check(listings: Listings) -> DataFrame:
    """Team statistics that differ from the sum over the team's player rows, one row each.

    A team without player rows has a sum of 0.  Players are summed per team
    before the join, so it meets one row per team on both sides.
    """
    listings.open_all()
    codes = listings.current("postseason", [B.CODE])
    parts = []
    for listing in ("batting", "pitching"):
        pairs = [(team, player) for of, team, player in TEAM_TOTALS if of == listing]
        players = listings.current(f"player_{listing}", [p for _, p in pairs]).groupBy(B.SEASON, F.col(B.TEAM).alias(B.CODE)).agg(
            *[F.sum(_counted(p)).alias(f"sum_{t}") for t, p in pairs])
        teams = listings.current(f"team_{listing}", [t for t, _ in pairs]).join(codes, [B.SEASON, B.TEAM])
        statistics = F.inline(F.array(*[F.struct(
            F.lit(t).alias("statistic"), _counted(t).alias("team_total"),
            F.coalesce(F.col(f"sum_{t}"), F.lit(0)).cast("bigint").alias("player_total")) for t, _ in pairs]))
        parts.append(teams.join(players, [B.SEASON, B.CODE], "left").select(F.lit(listing).alias("listing"), B.SEASON, B.TEAM, statistics))
    return reduce(DataFrame.unionByName, parts).where("team_total <> player_total")


def team_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team statistics that their players' rows don't add up to: missing players, or a correction on one side only."""
    return build_team_totals_check(Listings.from_dir(spark, base_dir))


def _totals_sql(listing: str) -> str:
    pairs = [(t, p) for of, t, p in TEAM_TOTALS if of == listing]
    value = lambda c: f"(floor({c}) * 3 + round(({c} - floor({c})) * 10))::BIGINT" if c.endswith("IP") else c
    each = "\nUNION ALL ".join(
        f"SELECT season, Tm, '{t}' AS statistic, {value('t.' + t)} AS team_total, "
        f"coalesce((SELECT sum({value('p.' + p)}) FROM cur_player_{listing} p WHERE p.season = t.season AND p.Tm = t.Abb), 0)::BIGINT "
        f"AS player_total FROM {listing}_teams t" for t, p in pairs)
    return f"SELECT '{listing}' AS listing, * FROM ({each}) WHERE team_total <> player_total"


TEAM_TOTALS_CHECK_SQL = with_ctes(
    ["cur_player_batting", "cur_player_pitching", "cur_team_batting", "cur_team_pitching", "cur_postseason"],
    "SELECT * FROM (WITH " + ", ".join(
        f"{n}_teams AS (SELECT t.*, l.Abb FROM cur_team_{n} t JOIN cur_postseason l ON t.season = l.season AND t.Tm = l.Tm)"
        for n in ("batting", "pitching")) + f"\n{_totals_sql('batting')}\nUNION ALL {_totals_sql('pitching')})")
