"""Feature rows stored season by season, so that a new fetch costs one season's work.

:func:`refresh_feature_table` compares the listings with what the stored feature
table was built from, and rebuilds only the seasons that differ.
:func:`stack_batches` puts feature tables together that were stored apart, such
as one for every five seasons, so that models can learn from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import fill_numeric_nulls, is_any_of
from cohortlab.operators.combine import union_many
from cohortlab.plans import baseball as B
from cohortlab.plans.feature_build import SEASON_FEATURE_TABLE_SQL, build_season_feature_table
from cohortlab.plans.listings import Listings
from cohortlab.plans.profile import MODELLING_TABLE_SQL, build_modelling_table
from cohortlab.session import reliable_checkpoint, scratch_path
from cohortlab.sources.files import write_csv
from cohortlab.sources.listings import LISTINGS, VERSION_COLUMN, listing_key
from cohortlab.sources.tables import overwrite_table, read_table, replace_partitions, table_exists, table_name_for


def season_versions(listings: Listings) -> dict[int | None, str]:
    """A checksum per season of all listings' rows, told by listing, key and fetch time.

    It changes when a row of the season is added, fetched again or removed, and
    when the feature table's columns change.  Only keys and times are read.
    """
    listings.open_all()
    rows = reduce(DataFrame.unionByName, [listings.raw(n).select(
        B.SEASON, F.xxhash64(F.lit(n), *listing_key(n), VERSION_COLUMN).alias("row")) for n in LISTINGS])
    columns = F.xxhash64(F.lit(",".join(B.FEATURE_TABLE_COLUMNS)))
    sums = rows.groupBy(B.SEASON).agg((F.sum(F.col("row").cast("decimal(38,0)")) + columns).cast("string").alias("version"))
    return {r[0]: r[1] for r in sums.collect()}  # one row per season


def refresh_feature_table(listings: Listings, table: str) -> tuple[DataFrame, list[int | None]]:
    """Bring stored table ``table`` up to date; return it and the seasons that were built anew.

    The table is partitioned by season, and only changed seasons' files are
    written.  What the seasons were built from is stored afterwards, in
    ``<table>_versions``: a run that is cut off before repeats its seasons next
    time.  Seasons that the listings no longer hold are left out of the result.
    """
    spark, log = listings.spark, f"{table}_versions"
    now = season_versions(listings)
    before = {r.season: (r.version, r.rows) for r in read_table(spark, log).collect()} if table_exists(spark, log) else {}
    changed = [s for s in now if before.get(s, (None,))[0] != now[s]]
    counts = {s: rows for s, (_, rows) in before.items() if s in now}
    if changed:
        features = reliable_checkpoint(build_season_feature_table(listings.for_seasons(changed)))
        counts |= dict.fromkeys(changed, 0) | {r[0]: r[1] for r in features.groupBy(B.SEASON).count().collect()}
        replace_partitions(features, table, B.SEASON)
    if changed or before.keys() - now.keys():
        overwrite_table(spark.createDataFrame([(s, now[s], counts[s]) for s in now], "season int, version string, rows long"), log)
    if not table_exists(spark, table):
        return spark.createDataFrame([], build_season_feature_table(listings).schema), changed
    stored = read_table(spark, table).select(*B.FEATURE_TABLE_COLUMNS)
    return stored.where(is_any_of(B.SEASON, [s for s in now if counts[s]])), changed


def store_season_batches(listings: Listings, name: str, size: int = 5) -> list[str]:
    """Build the feature rows of ``size`` seasons at a time, the latest first, each batch into a table of its own."""
    seasons = sorted(season_versions(listings), key=lambda s: (s is not None, s), reverse=True)
    batches = [seasons[i:i + size] for i in range(0, len(seasons), size)]
    tables = [f"{name}_{number}" for number, _ in enumerate(batches, 1)]
    for batch, table in zip(batches, tables):
        overwrite_table(build_season_feature_table(listings.for_seasons(batch)), table)
    return tables


def stack_batches(batches: Sequence[DataFrame], keys: Sequence[str] = (B.SEASON, B.CODE), period: str = B.SEASON) -> DataFrame:
    """All batches' rows in one table, with columns matched by name.

    Where several batches hold a period, the last of them counts and the others'
    rows of that period are left out.  Missing numbers are 0, such as those of a
    column that a batch lacks; missing text stays null, and so do keys.
    """
    tagged = [batch.withColumn("_batch", F.lit(i)) for i, batch in enumerate(batches)]
    rows = union_many(tagged, allow_missing=True)
    last = rows.groupBy(F.col(period).alias("_period")).agg(F.max("_batch").alias("_last"))
    kept = rows.join(last, rows[period].eqNullSafe(last["_period"]) & (F.col("_batch") == F.col("_last")), "left_semi")
    return fill_numeric_nulls(kept.drop("_batch"), keys=keys)


# --------------------------------------------------------------------- jobs

def multi_season_dataset(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """All seasons' feature rows in a stored table and a CSV folder, of which only changed seasons are built.

    ``csv_path`` is that folder; without it, a new one below the shared checkpoint folder is used.
    """
    features, _ = refresh_feature_table(Listings.from_dir(spark, base_dir), table_name_for("season_features", base_dir))
    write_csv(features, csv_path or scratch_path(spark, "feature_table_csv"))
    return features


def stacked_modelling_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scaled modelling rows, from feature tables stored for five seasons each."""
    tables = store_season_batches(Listings.from_dir(spark, base_dir), table_name_for("feature_batch", base_dir))
    stacked = reliable_checkpoint(stack_batches([read_table(spark, t) for t in tables]))
    return overwrite_table(build_modelling_table(stacked), table_name_for("stacked_modelling_table", base_dir))


MULTI_SEASON_DATASET_SQL = SEASON_FEATURE_TABLE_SQL
STACKED_MODELLING_TABLE_SQL = MODELLING_TABLE_SQL
