"""Jobs over published offers, their history and their venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators import best_offers, fields, history, pages, quality, titles, venues
from promocat.sources import publishing
from promocat.sources.tables import latest_date_rows, records, table, work_dir


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every offer, with its first and last date."""
    return history.offer_versions(table(spark, root, "offer_snapshots"))


def best_offers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The best current discount of every bank at every place on every weekday."""
    return best_offers.best_by_day(latest_date_rows(table(spark, root, "offer_snapshots")), table(spark, root, "places"))


def link_venue_names(spark: SparkSession, root: str) -> DataFrame:
    """The plain venue behind every decorated or branch spelling."""
    return venues.link_names(venues.build_venues(table(spark, root, "feed_records"), table(spark, root, "vocab_terms")))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """What followers of the catalog see for every day."""
    built = venues.build_venues(table(spark, root, "feed_records"), table(spark, root, "vocab_terms"))
    return best_offers.daily_summary(table(spark, root, "offer_snapshots"), built)


def best_bank_wallet(spark: SparkSession, root: str) -> DataFrame:
    """The best set of banks of every size, by the current offers."""
    return best_offers.best_banks(latest_date_rows(table(spark, root, "offer_snapshots")), table(spark, root, "banks"))


def audit_against_pages(spark: SparkSession, root: str) -> DataFrame:
    """Venues whose feed promises another discount than their own page shows."""
    feed = fields.extract_discount(table(spark, root, "feed_records").filter("title IS NOT NULL"))
    promised = titles.venue_keys(feed).filter("normalized_name <> ''").select("source", "restaurant_id", "dt", "run_id", "discount_pct")
    return pages.compare_discounts(promised, pages.page_discounts(table(spark, root, "venue_pages")))


def publish_versions(spark: SparkSession, root: str, store: str | None = None, rolled_back: str = "2026-03-15") -> DataFrame:
    """Publish all passing runs, with one rollback after the runs of the day ``rolled_back``; returns all versions.

    ``store`` may name an earlier run's store, which then gains only what is new.
    """
    store = store or work_dir(spark, "published")
    runs = quality.passing_runs(table(spark, root, "run_artifacts"))
    feed = records(spark, root, ["source", "dt", "run_id", "title", "discount_text", "location", "url"]).withColumnRenamed("source", "bank_id")
    early = F.col("dt") <= F.lit(rolled_back).cast("date")
    publishing.publish(store, runs.filter(early), feed)
    publishing.roll_back(spark, store, f"after {rolled_back}")
    publishing.publish(store, runs.filter(~early), feed)
    return publishing.versions(spark, store).select("bank_id", "version", "action", "dt", "run_id", "records", "is_live")
