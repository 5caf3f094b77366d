"""Read the seven season listings.

Each listing is one table with every season stacked and a ``season`` column,
plus ``fetched_at`` (when the row was fetched).  ``listing_path`` maps a
listing name to ``<base>/<name>.parquet``; any DataFrame with the same columns
(CSV, JDBC, a catalog table) can be passed to the operators instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import quote
from cohortlab.sources.files import TIMESTAMP_FORMAT, read_season_csv

PLAYER_LISTINGS = ("player_batting", "player_pitching")
TEAM_LISTINGS = ("team_batting", "team_pitching", "team_fielding", "team_misc", "postseason")
LISTINGS = ("team_batting", "player_batting", "team_pitching", "player_pitching",
            "team_fielding", "team_misc", "postseason")

# Listing keys: a player row is identified by season, team code and the player's
# stable code; a team row by season and full team name.
PLAYER_KEY = ("season", "Tm", "Name_additional")
TEAM_KEY = ("season", "Tm")
VERSION_COLUMN = "fetched_at"


def listing_key(name: str) -> tuple[str, ...]:
    return PLAYER_KEY if name in PLAYER_LISTINGS else TEAM_KEY


def listing_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_listing(spark: SparkSession, base_dir: str, name: str, infer_schema: bool = False) -> DataFrame:
    """All rows of one listing, repeats and superseded versions included.

    The listing's published layout is passed as the schema.  Files that lack one
    of its columns are refused, as Spark would read that column as null;
    ``infer_schema=True`` reads whatever layout the files have instead.
    """
    path = listing_path(base_dir, name)
    if infer_schema:
        return spark.read.parquet(path)
    found = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c, _ in listing_columns(name) if c.lower() not in found]
    if missing:
        raise ValueError(f"{path} lacks columns of the {name} listing: {', '.join(missing)}")
    return spark.read.schema(LISTING_SCHEMAS[name]).parquet(path)


# Site headers whose column is not the header with its symbols spelled out.
SITE_HEADERS = {"2B": "Doubles", "3B": "Triples", "#A-S": "Num_AS", "#a-tA-S": "Num_all_time_AS"}
SYMBOLS = {"/": "_per_", "#": "Num_", "%": "_pct", "+": "_plus"}


def column_for(header: str) -> str:
    """The listing column for a header as the site writes it: ``R/G`` is ``R_per_G``."""
    if header in SITE_HEADERS:
        return SITE_HEADERS[header]
    for symbol, words in SYMBOLS.items():
        header = header.replace(symbol, words)
    return re.sub(r"[^0-9A-Za-z_]+", "_", header)


def read_site_csv(spark: SparkSession, paths: str | Sequence[str], name: str) -> DataFrame:
    """One listing from CSV files with the site's own headers, one file per season, the year in its name.

    All files need the same header.  Without a ``fetched_at`` column a row counts
    as fetched when its file was last written, so a newer file of a season
    replaces an older one.  A number that can't be read is null.
    """
    headers = spark.read.option("header", True).csv(paths if isinstance(paths, str) else list(paths)).columns
    text = read_season_csv(spark, paths, T.StructType([T.StructField(h, T.StringType()) for h in headers]))
    found = {column_for(h): quote(h) for h in headers} | {"season": F.col("season")}
    if VERSION_COLUMN in found:
        found[VERSION_COLUMN] = F.try_to_timestamp(found[VERSION_COLUMN], F.lit(TIMESTAMP_FORMAT))
    else:
        found[VERSION_COLUMN] = F.col("_metadata.file_modification_time")
    missing = [c for c, _ in listing_columns(name) if c not in found]
    if missing:
        raise ValueError(f"{paths} lacks columns of the {name} listing: {', '.join(missing)}")
    return text.select(*[found[c].try_cast(t).alias(c) for c, t in listing_columns(name)])


# The published layout of each listing: column names and types, in file order.
# Used as the explicit schema when listings arrive as CSV and to state checks
# over every column.
LISTING_SCHEMAS = {
    "team_batting": "season int, Tm string, Num_Bat bigint, BatAge double, R_per_G double, G bigint, PA bigint, AB bigint, R bigint, H bigint, Doubles bigint, Triples bigint, HR bigint, RBI bigint, SB bigint, CS bigint, BB bigint, SO bigint, BA double, OBP double, SLG double, OPS double, OPS_plus bigint, TB bigint, GDP bigint, HBP bigint, SH bigint, SF bigint, IBB bigint, LOB bigint, fetched_at timestamp",
    "player_batting": "season int, Rk bigint, Name string, Age bigint, Tm string, Lg string, G bigint, PA bigint, AB bigint, R bigint, H bigint, Doubles bigint, Triples bigint, HR bigint, RBI bigint, SB bigint, CS bigint, BB bigint, SO bigint, BA double, OBP double, SLG double, OPS double, OPS_plus bigint, TB bigint, GDP bigint, HBP bigint, SH bigint, SF bigint, IBB bigint, Pos_Summary string, Name_additional string, fetched_at timestamp",
    "team_pitching": "season int, Tm string, Num_P bigint, PAge double, RA_per_G double, W bigint, L bigint, W_L_pct double, ERA double, G bigint, GS bigint, GF bigint, CG bigint, tSho bigint, cSho bigint, SV bigint, IP double, H bigint, R bigint, ER bigint, HR bigint, BB bigint, IBB bigint, SO bigint, HBP bigint, BK bigint, WP bigint, BF bigint, ERA_plus bigint, FIP double, WHIP double, H9 double, HR9 double, BB9 double, SO9 double, SO_per_W double, LOB bigint, fetched_at timestamp",
    "player_pitching": "season int, Rk bigint, Name string, Age bigint, Tm string, Lg string, W bigint, L bigint, W_L_pct double, ERA double, G bigint, GS bigint, GF bigint, CG bigint, SHO bigint, SV bigint, IP double, H bigint, R bigint, ER bigint, HR bigint, BB bigint, IBB bigint, SO bigint, HBP bigint, BK bigint, WP bigint, BF bigint, ERA_plus bigint, FIP double, WHIP double, H9 double, HR9 double, BB9 double, SO9 double, SO_per_W double, Name_additional string, fetched_at timestamp",
    "team_fielding": "season int, Tm string, Num_Fld bigint, RA_per_G double, DefEff double, G bigint, GS bigint, CG bigint, Inn double, Ch bigint, PO bigint, A bigint, E bigint, DP bigint, Fld_pct double, Rtot bigint, Rtot_per_yr bigint, Rdrs bigint, Rdrs_per_yr bigint, Rgood bigint, fetched_at timestamp",
    "team_misc": "season int, Tm string, Attendance string, Attend_per_G string, BatAge double, PAge double, BPF bigint, PPF bigint, Num_HOF bigint, Num_AS bigint, Num_all_time_AS bigint, Est_Payroll string, Time string, Chall bigint, Succ bigint, Succ_pct string, Managers string, fetched_at timestamp",
    "postseason": "season int, Tm string, Abb string, Postseason string, fetched_at timestamp",
}


def listing_columns(name: str) -> list[tuple[str, str]]:
    """(column, Spark SQL type) pairs of a listing's published layout."""
    return [tuple(part.strip().split(" ", 1)) for part in LISTING_SCHEMAS[name].split(",")]
