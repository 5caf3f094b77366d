import os
import tempfile

from pyspark.sql import functions as F

from cohortlab.plans import quality as q
from cohortlab.sources.files import read_csv, read_season_csv, write_csv
from cohortlab.sources.listings import LISTING_SCHEMAS, listing_path
from cohortlab.sources.tables import qualified, read_table
from cohortlab.streaming.refetch import start_current_table_upserts
from tests.oracle_check import assert_same


def test_stream_of_fetches_builds_the_current_table(spark, sf0001):
    raw = spark.read.parquet(listing_path(sf0001, "player_batting"))
    cut = raw.agg(F.percentile_approx(F.col("fetched_at").cast("long"), 0.5)).head()[0]
    early = F.col("fetched_at").cast("long") <= cut
    folder = os.path.join(tempfile.mkdtemp(prefix="fetches-"), "player_batting")
    raw.where(early).write.parquet(folder)
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    start_current_table_upserts(spark, folder, "player_batting", "stream_current", ckpt).awaitTermination()
    raw.where(~early).write.mode("append").parquet(folder)
    start_current_table_upserts(spark, folder, "player_batting", "stream_current", ckpt).awaitTermination()
    table = read_table(spark, "stream_current").select(*raw.columns)
    assert spark.table(qualified(spark, "stream_current")).count() == table.count()
    assert_same(table, sf0001, q.CURRENT_PLAYER_BATTING_SQL)
    # A replay of every file (as after losing the stream's checkpoint) changes nothing.
    replay = tempfile.mkdtemp(prefix="stream-replay-")
    start_current_table_upserts(spark, folder, "player_batting", "stream_current", replay).awaitTermination()
    assert_same(read_table(spark, "stream_current").select(*raw.columns), sf0001, q.CURRENT_PLAYER_BATTING_SQL)


def test_season_csv_folders_round_trip(spark, sf0001):
    raw = spark.read.parquet(listing_path(sf0001, "team_batting"))
    root = tempfile.mkdtemp(prefix="csv-seasons-")
    pdf = raw.toPandas()
    pdf["fetched_at"] = pdf["fetched_at"].dt.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    for season, part in pdf.groupby("season"):
        os.makedirs(os.path.join(root, str(season)))
        part.drop(columns=["season"]).to_csv(os.path.join(root, str(season), f"team_batting_{season}.csv"),
                                             index=False)
    schema = LISTING_SCHEMAS["team_batting"].replace("season int, ", "")
    back = read_season_csv(spark, os.path.join(root, "*", "team_batting_*.csv"), schema=schema)
    back = back.select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_csv_sink_round_trip(spark, sf0001):
    df = spark.read.parquet(listing_path(sf0001, "postseason")).drop("fetched_at")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "postseason")
    write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = read_csv(spark, out, schema=df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.col("Postseason").isNull()).count() == df.where(F.col("Postseason").isNull()).count()


def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest

    from cohortlab.sources.jdbc import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "predictions", partition_column="season", lower_bound=2006)
