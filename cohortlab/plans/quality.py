"""Data-quality jobs over the raw listings.

The listings are fetch logs: exact repeats, superseded versions (a later
re-fetch with corrected values), unreadable text numbers and codes that link
to no team.  These jobs measure all of that per listing and season, keep the
current version of each listing row in a stored table, and set unreadable
rows aside in a quarantine table, so that problems are visible before the
feature build's zero fill hides them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import parse_currency, quote
from cohortlab.operators.combine import join_many
from cohortlab.operators.current import current_rows
from cohortlab.operators.profiling import pivot_concat
from cohortlab.plans import baseball as B
from cohortlab.plans.listings import Listings
from cohortlab.plans.oracle import with_ctes
from cohortlab.sources.listings import LISTINGS, VERSION_COLUMN, listing_columns, listing_key
from cohortlab.sources.tables import overwrite_table, table_name_for, upsert_current

QUARANTINE_TABLE = "quarantine"


# ------------------------------------------------------- current tables

def upsert_listing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Merge a listing's rows into its stored current table and read the table back.

    The stored table is named after the listing and the input it was built
    from, so datasets do not mix; merging the same rows again changes nothing.
    """
    batch = Listings.from_dir(spark, base_dir).raw(name)
    table = table_name_for(f"current_{name}", base_dir)
    return upsert_current(batch, table, listing_key(name), VERSION_COLUMN)


def current_player_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current player-batting rows, kept in a stored table keyed (season, Tm, Name_additional)."""
    return upsert_listing(spark, base_dir, "player_batting")


def current_player_pitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current player-pitching rows, kept in a stored table keyed (season, Tm, Name_additional)."""
    return upsert_listing(spark, base_dir, "player_pitching")


def current_team_misc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current team-misc rows (payroll revisions applied), stored keyed (season, Tm)."""
    return upsert_listing(spark, base_dir, "team_misc")


# ------------------------------------------------------------ row counts

def _bits(conditions: list[Column]) -> Column:
    """Up to 63 conditions as one number; bit i is set where condition i holds."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
                                     for i, c in enumerate(conditions)])


def _version_counts(raw: DataFrame, name: str) -> DataFrame:
    """Per season: rows, distinct rows and current rows (= distinct keys) of one listing.

    Rows equal in key and fetch time are copies, so only these columns are
    read.  Copies are collapsed map-side, then counted per listing key.
    """
    key = list(listing_key(name))
    per_row = raw.groupBy(*key, VERSION_COLUMN).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("copies").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy(B.SEASON).agg(F.sum("rows").alias("rows"),
                                         F.sum("versions").alias("distinct_rows"),
                                         F.count(F.lit(1)).alias("current_rows"))


def build_season_row_counts(listings: Listings) -> DataFrame:
    listings.open_all()
    parts = []
    for name in LISTINGS:
        key = list(listing_key(name))
        per_key = listings.raw(name).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_key.groupBy(B.SEASON).agg(F.sum("rows").alias("rows"),
                                                   F.count(F.lit(1)).alias("current_rows"))
                     .select(F.lit(name).alias("table_name"), B.SEASON, "rows", "current_rows"))
    return reduce(DataFrame.unionByName, parts)


def season_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per listing and season, before and after reducing to current rows."""
    return build_season_row_counts(Listings.from_dir(spark, base_dir))


# ------------------------------------------------------------- validation

def bad_row_reason(name: str) -> Column | None:
    """Why a current row of listing ``name`` cannot be used, or null if it can.

    Attendance and payroll must read as numbers once ``$`` and ``,`` are
    removed; the postseason flag must be exactly ``Y`` or ``N``.  Other
    listings have no text that the feature build parses.
    """
    if name == "team_misc":
        return F.nullif(F.concat_ws("; ",
                                    F.when(parse_currency(B.ATTENDANCE_TEXT).isNull(),
                                           F.lit("Attendance is not a number")),
                                    F.when(parse_currency(B.PAYROLL_TEXT).isNull(),
                                           F.lit("Est_Payroll is not a number"))), F.lit(""))
    if name == "postseason":
        return F.when(F.coalesce(F.col("Postseason").isin("Y", "N"), F.lit(False)) == F.lit(False),
                      F.lit("Postseason is not Y or N"))
    return None


def build_raw_input_validation(listings: Listings) -> DataFrame:
    listings.open_all()
    parts = []
    for name in LISTINGS:
        counts = _version_counts(listings.raw(name), name)
        reason = bad_row_reason(name)
        if reason is None:
            checked = counts.withColumn("bad_rows", F.lit(0).cast("bigint"))
        else:
            key = list(listing_key(name))
            judged = listings.raw(name).select(*key, VERSION_COLUMN, reason.isNotNull().alias("bad"))
            bad = (current_rows(judged, key, VERSION_COLUMN, [B.SEASON, "bad"]).groupBy(B.SEASON)
                   .agg(F.count_if("bad").alias("bad_rows")))
            checked = counts.join(bad, [B.SEASON], "left")
        parts.append(checked.select(
            F.lit(name).alias("table_name"), B.SEASON, "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            (F.col("distinct_rows") - F.col("current_rows")).alias("superseded_rows"),
            F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")))
    return reduce(DataFrame.unionByName, parts)


def build_quarantine_rows(listings: Listings) -> DataFrame:
    """Current rows that fail their listing's readability check, with the reason."""
    parts = []
    for name in LISTINGS:
        reason = bad_row_reason(name)
        if reason is None:
            continue
        cur = listings.current(name)
        parts.append(cur.select(F.lit(name).alias("table_name"), B.SEASON, B.TEAM,
                                reason.alias("reason"),
                                F.to_json(F.struct(*[quote(c) for c in cur.columns])).alias("row_json"))
                     .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_rows(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the unreadable current rows to a quarantine table and return the table."""
    rows = build_quarantine_rows(Listings.from_dir(spark, base_dir))
    table = table or table_name_for(QUARANTINE_TABLE, base_dir)
    return overwrite_table(rows, table)


def raw_input_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and season: rows, exact repeats, superseded versions and unreadable rows.

    The unreadable rows are written to the quarantine table as a side step.
    """
    quarantine_bad_rows(spark, base_dir)
    return build_raw_input_validation(Listings.from_dir(spark, base_dir))


def _missing(field: T.StructField) -> Column:
    c = quote(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | c.rlike(r"^\s*$")
    return c.isNull()


def build_raw_missing_values(listings: Listings) -> DataFrame:
    """Per listing and column: current rows, and rows whose value is missing.

    A row's missing values become the bits of one number before the shuffle to
    current rows.  One aggregate then counts every column's bit, and ``stack``
    turns the single wide row into one row per column.
    """
    parts = []
    for name in LISTINGS:
        raw, key = listings.raw(name), list(listing_key(name))
        fields = raw.schema.fields
        flagged = raw.select(*key, VERSION_COLUMN, _bits([_missing(f) for f in fields]).alias("__missing"))
        cur = current_rows(flagged, key, VERSION_COLUMN, ["__missing"])
        wide = cur.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count_if(F.getbit("__missing", F.lit(i)) == 1).alias(f"m{i}") for i in range(len(fields))])
        pairs = ", ".join(f"'{f.name}', m{i}" for i, f in enumerate(fields))
        parts.append(wide.selectExpr(f"'{name}' AS table_name", "__rows AS rows",
                                     f"stack({len(fields)}, {pairs}) AS (column_name, missing)")
                     .select("table_name", "column_name", "rows", "missing"))
    return reduce(DataFrame.unionByName, parts)


def raw_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of every raw listing, before any zero fill."""
    return build_raw_missing_values(Listings.from_dir(spark, base_dir))


# ---------------------------------------------------------------- players

def build_distinct_players(listings: Listings, approximate: bool = False,
                           rsd: float = 0.01) -> DataFrame:
    """Distinct player codes per season in each player listing (0 where a listing lacks it)."""
    def per_season(name: str, alias: str) -> DataFrame:
        code = F.col("Name_additional")
        agg = F.approx_count_distinct(code, rsd) if approximate else F.count_distinct(code)
        return listings.raw(name).groupBy(B.SEASON).agg(agg.alias(alias))
    return join_many([per_season("player_batting", "batters"),
                      per_season("player_pitching", "pitchers")],
                     [B.SEASON], "full", fill_zero=True)


def distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of different batters and pitchers per season."""
    return build_distinct_players(Listings.from_dir(spark, base_dir))


def approx_distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of different batters and pitchers per season (1% rsd)."""
    return build_distinct_players(Listings.from_dir(spark, base_dir), approximate=True)


def build_eligibility_summary(listings: Listings) -> DataFrame:
    bat = listings.current("player_batting", ["PA"])
    pit = listings.current("player_pitching", ["IP"])
    tot = F.col(B.TEAM) == F.lit(B.TOTAL_ROW)
    b = bat.groupBy(B.SEASON).agg(
        F.count(F.lit(1)).alias("batting_rows"), F.count_if(tot).alias("batting_tot_rows"),
        F.count_if((F.col("PA") >= 100) & ~tot).alias("eligible_batters"))
    p = pit.groupBy(B.SEASON).agg(
        F.count(F.lit(1)).alias("pitching_rows"), F.count_if(tot).alias("pitching_tot_rows"),
        F.count_if((F.col("IP") >= 70) & ~tot).alias("eligible_pitchers"))
    return join_many([b, p], [B.SEASON], "full", fill_zero=True).select(
        B.SEASON, "batting_rows", "batting_tot_rows", "eligible_batters",
        "pitching_rows", "pitching_tot_rows", "eligible_pitchers")


def eligibility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: current player rows, season-total rows and eligible members."""
    return build_eligibility_summary(Listings.from_dir(spark, base_dir))


def build_orphan_team_codes(listings: Listings) -> DataFrame:
    def per_code(name: str, alias: str) -> DataFrame:
        cur = listings.current(name, [])
        return (cur.where(F.col(B.TEAM) != F.lit(B.TOTAL_ROW))
                   .groupBy(B.SEASON, F.col(B.TEAM).alias(B.CODE))
                   .agg(F.count(F.lit(1)).alias(alias)))
    codes = join_many([per_code("player_batting", "batting_rows"),
                       per_code("player_pitching", "pitching_rows")],
                      [B.SEASON, B.CODE], "full", fill_zero=True)
    linked = listings.current("postseason", [B.CODE]).select(B.SEASON, B.CODE)
    return codes.join(linked, [B.SEASON, B.CODE], "left_anti")


def orphan_team_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player-listing team codes of a season that no postseason row links to a team."""
    return build_orphan_team_codes(Listings.from_dir(spark, base_dir))


def _traded(cur: DataFrame, listing: str, additive: list[str]) -> DataFrame:
    """One aggregate per (season, player): season-total values beside sums of team rows."""
    tot = F.col(B.TEAM) == F.lit(B.TOTAL_ROW)
    aggs = [F.count_if(tot).alias("__tot"), F.count_if(~tot).alias("team_rows")]
    for c in additive:
        aggs.append(F.sum(F.when(tot, F.col(c))).alias(f"t_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(~tot, F.col(c))), F.lit(0)).alias(f"s_{c}"))
    per_player = cur.groupBy(B.SEASON, "Name_additional").agg(*aggs).where(F.col("__tot") > 0)
    same = reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(f"t_{c}") == F.col(f"s_{c}"), F.lit(False)) for c in additive])
    return per_player.select(F.lit(listing).alias("listing"), B.SEASON, "Name_additional",
                             "team_rows", same.alias("consistent"))


def build_traded_totals_check(listings: Listings) -> DataFrame:
    bat = listings.current("player_batting", B.BATTING_ADDITIVE)
    pit = listings.current("player_pitching", B.PITCHING_ADDITIVE)
    return _traded(bat, "batting", B.BATTING_ADDITIVE).unionByName(
        _traded(pit, "pitching", B.PITCHING_ADDITIVE))


def traded_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each traded player-season, whether the TOT row equals the sum of the team rows."""
    return build_traded_totals_check(Listings.from_dir(spark, base_dir))


def build_postseason_history_wide(listings: Listings, seasons: list[int] | None = None) -> DataFrame:
    """One row per team code, one text column per season holding its postseason flag(s).

    Several flags in one season are concatenated in ascending order; no row,
    or only nulls, gives the empty string.  Without ``seasons`` the pivot
    values are the seasons present in the listing.
    """
    cur = listings.current("postseason", [B.CODE, "Postseason"])
    if seasons is None:
        seasons = sorted(r[0] for r in cur.select(B.SEASON).distinct().collect())
    wide = pivot_concat(cur, B.CODE, B.SEASON, "Postseason", seasons)
    return wide.select(B.CODE, *[str(s) for s in seasons])


def postseason_history_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team code's postseason flag per season, one column per season."""
    return build_postseason_history_wide(Listings.from_dir(spark, base_dir), B.SEASONS)


# ------------------------------------------------------------ oracle SQL

_union = "\nUNION ALL\n"
SEASON_ROW_COUNTS_SQL = with_ctes(
    [f"cur_{n}" for n in LISTINGS],
    _union.join(
        f"SELECT '{n}' AS table_name, r.season, r.rows, c.current_rows FROM "
        f"(SELECT season, count(*)::BIGINT AS rows FROM {n} GROUP BY season) r JOIN "
        f"(SELECT season, count(*)::BIGINT AS current_rows FROM cur_{n} GROUP BY season) c "
        f"ON r.season = c.season" for n in LISTINGS))

_BAD = {
    "team_misc": "TRY_CAST(regexp_replace(Attendance, '[$,]', '', 'g') AS DOUBLE) IS NULL OR "
                 "TRY_CAST(regexp_replace(Est_Payroll, '[$,]', '', 'g') AS DOUBLE) IS NULL",
    "postseason": "Postseason IS NULL OR Postseason NOT IN ('Y', 'N')",
}
RAW_INPUT_VALIDATION_SQL = with_ctes(
    [f"cur_{n}" for n in LISTINGS],
    _union.join(
        f"SELECT '{n}' AS table_name, r.season, r.rows, (r.rows - d.distinct_rows)::BIGINT AS repeated_rows, "
        f"(d.distinct_rows - c.current_rows)::BIGINT AS superseded_rows, c.bad_rows FROM "
        f"(SELECT season, count(*)::BIGINT AS rows FROM {n} GROUP BY season) r JOIN "
        f"(SELECT season, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM {n}) GROUP BY season) d "
        f"ON r.season = d.season JOIN "
        f"(SELECT season, count(*)::BIGINT AS current_rows, "
        f"count(*) FILTER (WHERE {_BAD.get(n, 'false')})::BIGINT AS bad_rows FROM cur_{n} GROUP BY season) c "
        f"ON r.season = c.season" for n in LISTINGS))

DISTINCT_PLAYERS_SQL = (
    "SELECT coalesce(b.season, p.season) AS season, coalesce(b.batters, 0)::BIGINT AS batters, "
    "coalesce(p.pitchers, 0)::BIGINT AS pitchers FROM "
    "(SELECT season, count(DISTINCT Name_additional) AS batters FROM player_batting GROUP BY season) b "
    "FULL OUTER JOIN "
    "(SELECT season, count(DISTINCT Name_additional) AS pitchers FROM player_pitching GROUP BY season) p "
    "ON b.season = p.season")

ELIGIBILITY_SUMMARY_SQL = with_ctes(
    ["cur_player_batting", "cur_player_pitching"],
    "SELECT coalesce(b.season, p.season) AS season, coalesce(b.batting_rows, 0) AS batting_rows, "
    "coalesce(b.batting_tot_rows, 0) AS batting_tot_rows, coalesce(b.eligible_batters, 0) AS eligible_batters, "
    "coalesce(p.pitching_rows, 0) AS pitching_rows, coalesce(p.pitching_tot_rows, 0) AS pitching_tot_rows, "
    "coalesce(p.eligible_pitchers, 0) AS eligible_pitchers FROM "
    "(SELECT season, count(*)::BIGINT AS batting_rows, count(*) FILTER (WHERE Tm = 'TOT')::BIGINT AS batting_tot_rows, "
    "count(*) FILTER (WHERE PA >= 100 AND Tm <> 'TOT')::BIGINT AS eligible_batters FROM cur_player_batting GROUP BY season) b "
    "FULL OUTER JOIN "
    "(SELECT season, count(*)::BIGINT AS pitching_rows, count(*) FILTER (WHERE Tm = 'TOT')::BIGINT AS pitching_tot_rows, "
    "count(*) FILTER (WHERE IP >= 70 AND Tm <> 'TOT')::BIGINT AS eligible_pitchers FROM cur_player_pitching GROUP BY season) p "
    "ON b.season = p.season")

ORPHAN_TEAM_CODES_SQL = with_ctes(
    ["cur_player_batting", "cur_player_pitching", "cur_postseason"],
    "SELECT * FROM (SELECT coalesce(b.season, p.season) AS season, coalesce(b.Abb, p.Abb) AS Abb, "
    "coalesce(b.n, 0)::BIGINT AS batting_rows, coalesce(p.n, 0)::BIGINT AS pitching_rows FROM "
    "(SELECT season, Tm AS Abb, count(*) AS n FROM cur_player_batting WHERE Tm <> 'TOT' GROUP BY 1, 2) b "
    "FULL OUTER JOIN "
    "(SELECT season, Tm AS Abb, count(*) AS n FROM cur_player_pitching WHERE Tm <> 'TOT' GROUP BY 1, 2) p "
    "ON b.season = p.season AND b.Abb = p.Abb) o "
    "WHERE NOT EXISTS (SELECT 1 FROM cur_postseason s WHERE s.season = o.season AND s.Abb = o.Abb)")


def _traded_sql(listing: str, table: str, cols: list[str]) -> str:
    same = " AND ".join(
        f"coalesce(t.{c} = coalesce(s.{c}, 0), false)" for c in cols)
    sums = ", ".join(f"sum({c}) AS {c}" for c in cols)
    return (f"SELECT '{listing}' AS listing, t.season, t.Name_additional, "
            f"coalesce(s.team_rows, 0)::BIGINT AS team_rows, ({same}) AS consistent "
            f"FROM (SELECT * FROM {table} WHERE Tm = 'TOT') t LEFT JOIN "
            f"(SELECT season, Name_additional, count(*) AS team_rows, {sums} FROM {table} "
            f"WHERE Tm <> 'TOT' GROUP BY 1, 2) s "
            f"ON t.season = s.season AND t.Name_additional = s.Name_additional")


TRADED_TOTALS_CHECK_SQL = with_ctes(
    ["cur_player_batting", "cur_player_pitching"],
    _traded_sql("batting", "cur_player_batting", B.BATTING_ADDITIVE) + _union
    + _traded_sql("pitching", "cur_player_pitching", B.PITCHING_ADDITIVE))

_SEASONS_WIDE = list(range(2006, 2020)) + [2021]
POSTSEASON_HISTORY_WIDE_SQL = with_ctes(
    ["cur_postseason"],
    "SELECT Abb, " + ", ".join(
        f"coalesce(string_agg(Postseason, '' ORDER BY Postseason) FILTER (WHERE season = {s}), '') AS \"{s}\""
        for s in _SEASONS_WIDE) + " FROM cur_postseason GROUP BY Abb")


def _missing_sql(name: str, col: str, dtype: str) -> str:
    if dtype in ("DOUBLE", "FLOAT"):
        cond = f"\"{col}\" IS NULL OR isnan(\"{col}\")"
    elif dtype == "VARCHAR":
        cond = f"\"{col}\" IS NULL OR regexp_full_match(\"{col}\", '\\s*')"
    else:
        cond = f"\"{col}\" IS NULL"
    return (f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {cond})::BIGINT AS missing FROM cur_{name}")


_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
               "timestamp": "TIMESTAMP"}
RAW_MISSING_VALUES_SQL = with_ctes(
    [f"cur_{n}" for n in LISTINGS],
    _union.join(_missing_sql(n, c, _DUCK_TYPES[t]) for n in LISTINGS for c, t in listing_columns(n)))


CURRENT_PLAYER_BATTING_SQL = with_ctes(["cur_player_batting"], "SELECT * FROM cur_player_batting")
CURRENT_PLAYER_PITCHING_SQL = with_ctes(["cur_player_pitching"], "SELECT * FROM cur_player_pitching")
CURRENT_TEAM_MISC_SQL = with_ctes(["cur_team_misc"], "SELECT * FROM cur_team_misc")
