"""Access to the seven listings of one dataset, raw or reduced to current rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.columns import is_any_of
from cohortlab.operators.current import current_rows
from cohortlab.sources.listings import LISTINGS, VERSION_COLUMN, listing_key, read_listing, read_site_csv


class Listings:
    """The listings of one dataset.

    Build it from a folder of Parquet listings (:meth:`from_dir`) or from any
    DataFrames with the listing columns (:meth:`from_frames`), e.g. CSV season
    folders read with ``cohortlab.sources.files.read_season_csv``.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 base_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Listings":
        return cls(spark, base_dir=base_dir)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Listings":
        first = next(iter(frames.values()))
        return cls(first.sparkSession, frames=frames)

    @classmethod
    def from_season_csv(cls, spark: SparkSession, folder: str, prefixes: Mapping[str, str] | None = None) -> "Listings":
        """CSV files ``<folder>/<year>/<prefix>_<year>.csv`` with the site's headers.

        A listing's prefix is its name unless ``prefixes`` gives another.
        """
        prefixes = dict(prefixes or {})
        return cls(spark, frames={n: read_site_csv(spark, f"{folder.rstrip('/')}/*/{prefixes.get(n, n)}_*.csv", n)
                                  for n in LISTINGS})

    def raw(self, name: str) -> DataFrame:
        """All rows of a listing, repeats and superseded versions included."""
        if name not in LISTINGS:
            raise KeyError(f"unknown listing {name!r}")
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"listing {name!r} was not supplied")
            self._frames[name] = read_listing(self.spark, self.base_dir, name)
        return self._frames[name]

    def open_all(self) -> "Listings":
        """Open all listings of the folder at the same time, as each one's columns are checked by a small job."""
        if self.base_dir is not None:
            with ThreadPoolExecutor(len(LISTINGS)) as pool:
                list(pool.map(self.raw, LISTINGS))
        return self

    def current(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Current rows of a listing; ``columns`` narrows what is carried (keys always kept)."""
        key = list(listing_key(name))
        if columns is not None:
            columns = key + [c for c in columns if c not in key]
        return current_rows(self.raw(name), key, VERSION_COLUMN, columns)

    def for_seasons(self, seasons: Sequence[int | None]) -> "Listings":
        """The same listings, read for these seasons only."""
        return Listings(self.spark, frames={n: self.open_all().raw(n).where(is_any_of("season", seasons)) for n in LISTINGS})
