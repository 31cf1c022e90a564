"""Jobs over stored web pages.  Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators import pages as pg
from promocat.sources.tables import table, work_dir


def extract_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """One record per offer card of the stored listing pages."""
    return pg.extract_listing_cards(table(spark, root, "page_store"))


def page_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch per URL; URLs whose latest fetch failed are written to a quarantine folder."""
    status = pg.page_fetch_status(table(spark, root, "page_store"))
    quarantine = work_dir(spark, "page_quarantine")
    status.filter(~F.col("ok")).write.mode("overwrite").parquet(quarantine)
    return status
