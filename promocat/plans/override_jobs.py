"""Hand-correction jobs over the current offers.  Each takes ``(spark, root)``.

The current offers (latest snapshot date) get their venue's name and
attributes from the venue dimension and an ``address`` column, then the
rules of ``override_rules`` are applied in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators import overrides as ov
from promocat.operators.venues import build_venues
from promocat.sources.tables import latest_date_rows, table

OFFER_COLUMNS = ["snapshot_date", "offer_id", "restaurant_id", "bank_id", "card_type_id", "location_id",
                 "address", "valid_days", "discount_pct", "discount_cap"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    venues = build_venues(table(spark, root, "feed_records"), table(spark, root, "vocab_terms")) \
        .withColumn("instagram", F.lit(None).cast("string"))
    offers = latest_date_rows(table(spark, root, "offer_snapshots")) \
        .withColumn("address", F.lit(None).cast("string")).select(*OFFER_COLUMNS)
    return ov.with_venue_columns(offers, venues), venues


def _rules(spark: SparkSession, root: str, *actions: str) -> list[ov.Rule]:
    return ov.load_rules(table(spark, root, "override_rules"), actions or None)


def suppress_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current offers matched by no suppress rule."""
    offers, _ = _inputs(spark, root)
    return ov.suppress_offers(offers, _rules(spark, root, "suppress")).select("offer_id")


def patch_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current offers after the unconditional offer patches."""
    offers, _ = _inputs(spark, root)
    return ov.patch_offers(offers, _rules(spark, root, "patch_offer")).select(*OFFER_COLUMNS, "venue_name")


def patch_offers_until(spark: SparkSession, root: str) -> DataFrame:
    """Current offers after the time-limited patches that are still valid on the snapshot date."""
    offers, _ = _inputs(spark, root)
    return ov.patch_offers(offers, _rules(spark, root, "patch_until"), as_of=F.col("snapshot_date")) \
        .select(*OFFER_COLUMNS, "venue_name")


def patch_venues(spark: SparkSession, root: str) -> DataFrame:
    """The venue dimension after the venue patches."""
    offers, venues = _inputs(spark, root)
    _, patched = ov.patch_venues(offers, venues, _rules(spark, root, "patch_venue"))
    return patched


def clone_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current offers plus the copies made by clone rules."""
    offers, _ = _inputs(spark, root)
    return ov.clone_offers(offers, _rules(spark, root, "clone")).select(*OFFER_COLUMNS, "venue_name")


def expand_to_branches(spark: SparkSession, root: str) -> DataFrame:
    """Current offers with matched venues' offers replaced by one offer per branch."""
    offers, _ = _inputs(spark, root)
    offers = offers.withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    run_ts = ov.run_time(F.col("snapshot_date"))
    return ov.expand_to_branches(offers, _rules(spark, root, "expand"), run_ts) \
        .select(*OFFER_COLUMNS, "venue_name", "scraped_at")


def apply_override_rules(spark: SparkSession, root: str) -> DataFrame:
    """Current offers after every rule in order (patches, venue patches, suppressions,
    clones, branch expansions), with the patched venue name."""
    offers, venues = _inputs(spark, root)
    offers = offers.withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    out, _ = ov.apply_override_rules(offers, venues, _rules(spark, root), as_of=F.col("snapshot_date"),
                                     run_ts=ov.run_time(F.col("snapshot_date")))
    return out.select(*OFFER_COLUMNS, "venue_name", "scraped_at")
