"""Landing and curated-zone jobs.  Each takes ``(spark, root)`` and writes under the
session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promocat.sources import feeds
from promocat.sources.tables import table, work_dir


def land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed record by source, date and run, once per record; report per-run counts."""
    return feeds.land_raw(table(spark, root, "feed_records"), work_dir(spark, "raw"))


def write_curated(spark: SparkSession, root: str) -> DataFrame:
    """Write distinct records as Parquet per source and run; report rows and input files per run."""
    return feeds.write_curated(table(spark, root, "feed_records"), work_dir(spark, "curated"))
