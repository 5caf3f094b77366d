import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlab.plans import batches as b
from cohortlab.plans import players as pl
from cohortlab.plans.feature_build import build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.sources.files import read_csv
from cohortlab.sources.listings import LISTINGS
from cohortlab.sources.tables import read_table, write_sorted
from tests.oracle_check import assert_same


def files_of(spark, table):
    """Season folder and name of each stored file, on local storage."""
    found = read_table(spark, table).select("_metadata.file_path").distinct().collect()
    return {tuple(r[0].split("/")[-2:]) for r in found}


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_new_fetch_rewrites_only_its_season(spark, sf0001):
    raw = {n: Listings.from_dir(spark, sf0001).raw(n) for n in LISTINGS}
    first, built = b.refresh_feature_table(Listings.from_frames(raw), "refresh_test")
    assert len(built) == 15 and same_rows(first, build_season_feature_table(Listings.from_frames(raw)))
    before = files_of(spark, "refresh_test")
    assert b.refresh_feature_table(Listings.from_frames(raw), "refresh_test")[1] == [] and files_of(spark, "refresh_test") == before
    # One team's season is fetched again with another payroll.
    team = raw["team_misc"].where("season = 2011 AND Tm <> 'League Average'").orderBy("Tm").limit(1)
    again = team.withColumns({"Est_Payroll": F.lit("$7"), "fetched_at": F.lit("2030-01-01").cast("timestamp")})
    fetched = Listings.from_frames({**raw, "team_misc": raw["team_misc"].unionByName(again)})
    second, built = b.refresh_feature_table(fetched, "refresh_test")
    assert built == [2011] and second.where("Payroll = 7").count() == 1
    assert same_rows(second, build_season_feature_table(fetched))
    assert {folder for folder, _ in files_of(spark, "refresh_test") ^ before} == {"season=2011"}
    # A season that the listings no longer hold is left out.
    fewer = Listings.from_frames({n: df.where("season > 2006") for n, df in raw.items()})
    third, built = b.refresh_feature_table(fewer, "refresh_test")
    assert built == [2011] and same_rows(third, build_season_feature_table(fewer))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_seasons_and_stacked_batches_equal_a_whole_build(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    out = str(tmp_path / "features")
    stored = b.multi_season_dataset(spark, base, out)
    assert assert_same(stored, base, b.MULTI_SEASON_DATASET_SQL) > 0
    assert same_rows(read_csv(spark, out, schema=stored.schema), stored)
    assert assert_same(b.stacked_modelling_table(spark, base), base, b.STACKED_MODELLING_TABLE_SQL) > 0


def test_stacking_batches_with_other_columns(spark):
    old = spark.createDataFrame([(2006, "A", 1, "x"), (2007, "A", 2, None), (None, "A", 3, "y")], "season int, Abb string, R long, note string")
    new = spark.createDataFrame([("B", 2007, 0.5), ("C", 2007, None), (None, 2008, 1.5)], "Abb string, season int, ERA double")
    got = {tuple(r) for r in b.stack_batches([old, new]).collect()}
    assert got == {(2006, "A", 1, "x", 0.0), (None, "A", 3, "y", 0.0), (2007, "B", 0, None, 0.5), (2007, "C", 0, None, 0.0), (2008, None, 0, None, 1.5)}
    with pytest.raises(ValueError):
        b.stack_batches([])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_players_equal_their_statements(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same(pl.batter_careers(spark, base), base, pl.BATTER_CAREERS_SQL) > 0
    assert_same(pl.team_totals_check(spark, base), base, pl.TEAM_TOTALS_CHECK_SQL)


def test_innings_count_in_thirds(spark):
    innings = spark.createDataFrame([(10.2,), (0.1,), (1450.0,), (None,)], "ip double").select(pl.innings_in_thirds(F.col("ip")))
    assert [r[0] for r in innings.collect()] == [32, 1, 4350, None]


def test_sorted_table_lets_readers_skip_files(spark, sf001):
    rows = pl.build_batter_careers(Listings.from_dir(spark, sf001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows make a single file
    try:
        stored = write_sorted(rows, "sorted_test", [pl.PLAYER, "season"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert same_rows(stored, rows)
    parts = sorted({r[0] for r in stored.select("_metadata.file_path").distinct().collect()})
    keys, ranges = [], []
    for path in parts:
        file = pq.ParquetFile(path.removeprefix("file:"))
        column = file.schema_arrow.names.index(pl.PLAYER)
        groups = [file.metadata.row_group(i).column(column).statistics for i in range(file.num_row_groups)]
        ranges.append((min(g.min for g in groups), max(g.max for g in groups)))
        keys += [tuple(r.values()) for r in file.read([pl.PLAYER, "season"]).to_pylist()]
    assert len(parts) > 4 and keys == sorted(keys)
    player = keys[len(keys) // 2][0]
    assert sum(low <= player <= high for low, high in ranges) <= 2
