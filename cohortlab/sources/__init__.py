"""Readers and writers: Parquet listings, CSV season folders, JDBC and catalog tables."""
