"""Keep a stored current table up to date as listing fetches arrive as files.

Listings are re-fetched over months: corrections to a season arrive long after
its first fetch.  This job watches a folder of Parquet listing files and
merges each micro-batch into the stored current table with the same upsert as
the batch jobs, so the table always holds, per listing key, the version with
the greatest ``fetched_at`` seen so far.  The upsert is idempotent (merging a
batch twice changes nothing), so replays after a failure leave the table
correct; the stream's checkpoint location records which files were merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.sources.listings import LISTING_SCHEMAS, VERSION_COLUMN, listing_key
from cohortlab.sources.tables import upsert_current


def listing_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of the listing files that appear in ``folder``."""
    reader = spark.readStream.schema(LISTING_SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_current_table_upserts(spark: SparkSession, folder: str, name: str, table: str,
                                checkpoint_location: str, available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start merging new files of listing ``name`` into stored current table ``table``.

    ``available_now`` processes every file present and stops (a scheduled
    catch-up run); otherwise the query keeps running with ``processing_time``
    triggers.
    """
    key = listing_key(name)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            upsert_current(batch, table, key, VERSION_COLUMN)

    writer = (listing_stream(spark, folder, name).writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
