"""CSV season folders in, CSV out.

``read_season_csv`` reads many season files at once and derives ``season``
from each file's path, so one plan covers every season instead of one read and
one join chain per year.  With an explicit schema there is no inference pass;
``enforceSchema=False`` makes Spark check each file's header against the
schema by name, so a season whose columns moved fails loudly instead of being
read by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 8601 with microseconds and offset: CSV round trips keep full timestamp precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_season_csv(spark: SparkSession, paths: str | Sequence[str],
                    schema: T.StructType | str | None = None,
                    season_pattern: str = r"(\d{4})[^/]*$") -> DataFrame:
    """Comma-separated files with a header; ``season`` is taken from the file name."""
    reader = (spark.read.option("header", True).option("sep", ",")
                   .option("timestampFormat", TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    season = F.regexp_extract(F.col("_metadata.file_path"), season_pattern, 1).try_cast("int")
    return df.withColumn("season", season)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV with a header; by default fail if ``path`` exists.

    Text is written as is (no trimming) and timestamps keep microseconds, so
    :func:`read_csv` with the same schema gives back the same rows.

    ``single_file=True`` funnels the rows through one writer task and is meant
    for small, final tables only; large outputs keep one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read back a CSV folder written by :func:`write_csv`."""
    reader = spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
