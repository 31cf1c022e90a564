"""Jobs over the daily offer snapshots: catalog, reports, diffs, audits, stores.

Each takes ``(spark, root)``; ``root`` holds the input tables.  Jobs that
store data write to a fresh folder under the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators import dedup, history, quality, reports
from promocat.operators.venues import blocked_venue_ids, build_venues, purge_venues
from promocat.sources.tables import latest_date_rows, table, work_dir

DIFF_DAY = "2026-03-15"


def current_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers of the latest snapshot date."""
    return latest_date_rows(table(spark, root, "offer_snapshots"))


def venues(spark: SparkSession, root: str) -> DataFrame:
    return build_venues(table(spark, root, "feed_records"), table(spark, root, "vocab_terms"))


def offer_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog: offers with bank, venue, place and card names."""
    return reports.offer_catalog(current_offers(spark, root), table(spark, root, "banks"),
                                 table(spark, root, "places"), table(spark, root, "card_types"),
                                 venues(spark, root))


def search_catalog(spark: SparkSession, root: str, bank: str = "Banco Andino", title: str = "pizz",
                   place: str = "quel|ond", days: tuple[str, ...] = ("Lunes", "Todos los días")) -> DataFrame:
    """Which discounts can I use with this bank, at this kind of venue, in this place, on this day?"""
    return reports.search_catalog(offer_catalog(spark, root), bank=bank, title=title, place=place,
                                  days=list(days))


def catalog_totals(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of venues, chain venues and current offers."""
    return reports.catalog_totals(venues(spark, root), current_offers(spark, root))


def offers_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return reports.offers_by_bank(current_offers(spark, root), table(spark, root, "banks"))


def offers_by_card(spark: SparkSession, root: str) -> DataFrame:
    return reports.offers_by_card(current_offers(spark, root), table(spark, root, "banks"),
                                  table(spark, root, "card_types"))


def catalog_facets(spark: SparkSession, root: str) -> DataFrame:
    return reports.catalog_facets(offer_catalog(spark, root))


def venue_offers_top(spark: SparkSession, root: str, patterns: tuple[str, ...] = ("tornavento", "kelpo"),
                     n: int = 20) -> DataFrame:
    return reports.venue_offers_top(current_offers(spark, root), venues(spark, root), table(spark, root, "banks"),
                                    table(spark, root, "places"), list(patterns), n)


def dedupe_identical_offers(spark: SparkSession, root: str) -> DataFrame:
    """One current offer per bank, discount, day label, venue and place."""
    return dedup.dedupe_identical_offers(current_offers(spark, root)).select(
        "offer_id", "bank_id", "discount_pct", "valid_days", "restaurant_id", "location_id")


def collapse_chain_branches(spark: SparkSession, root: str) -> DataFrame:
    """Current offers with chain venues' branches merged into one offer at every branch."""
    chains = venues(spark, root).filter("is_chain").select("restaurant_id")
    return dedup.collapse_chain_branches(current_offers(spark, root).select(*history.FACT_COLUMNS), chains)


def offer_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.offer_outliers(current_offers(spark, root))


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_violations(current_offers(spark, root), table(spark, root, "banks"),
                                        table(spark, root, "places"), table(spark, root, "card_types"))


def purge_venues_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot offers that do not point at a blocklisted venue."""
    blocked = blocked_venue_ids(table(spark, root, "feed_records"), table(spark, root, "vocab_terms"))
    return purge_venues(table(spark, root, "offer_snapshots"), blocked).select(
        "snapshot_date", "offer_id", "restaurant_id")


def previous_snapshot(spark: SparkSession, root: str, first_day: str = "2026-01-01",
                      last_day: str = "2026-03-31") -> DataFrame:
    return history.previous_snapshot(table(spark, root, "offer_snapshots"), first_day, last_day)


def daily_offer_diff(spark: SparkSession, root: str, day: str = DIFF_DAY) -> DataFrame:
    """Diff rows of ``day``, written to the diff store (replacing that date) and read back."""
    rows = history.diff_for_date(table(spark, root, "offer_snapshots"), day)
    store = work_dir(spark, "diff_offers")
    history.replace_slice(rows, store, "diff_date", day)
    return spark.read.parquet(store).select(*history.DIFF_COLUMNS)


def diff_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Diff rows of every snapshot date against its predecessor, stored by date and read back."""
    rows = history.diff_all(table(spark, root, "offer_snapshots"))
    store = work_dir(spark, "diff_history")
    history.write_partitioned(rows, store, "diff_date")
    return spark.read.parquet(store).select(*history.DIFF_COLUMNS)


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Diff summaries written as one JSON document per date and run, then read back."""
    from promocat.sources.reports import read_summaries, write_summaries
    snaps = table(spark, root, "offer_snapshots")
    summary = history.diff_summary(snaps, history.diff_all(snaps))
    runs = snaps.groupBy(F.col("snapshot_date").alias("diff_date")).agg(F.max("run_id").alias("run_id"))
    docs = summary.join(runs, "diff_date", "left").withColumn(
        "run_id", F.coalesce("run_id", F.concat(F.lit("scheduled__"), F.col("diff_date").cast("string"),
                                                F.lit("T06:00:00+00:00"))))
    store = work_dir(spark, "diff_reports")
    write_summaries(docs, store)
    return read_summaries(spark, store)


def diff_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of changed offers, totals and a status for every calendar day."""
    return stored_summaries(spark, root).select(
        "diff_date", "status", "prev_snapshot_date", "counts.added", "counts.removed", "counts.changed",
        "counts.current_total", "counts.previous_total")


def describe_changes(spark: SparkSession, root: str, day: str = DIFF_DAY) -> DataFrame:
    rows = history.diff_for_date(table(spark, root, "offer_snapshots"), day)
    return history.describe_changes(rows.filter(F.col("diff_type") == "changed"))


def diff_details(spark: SparkSession, root: str, day: str = DIFF_DAY) -> DataFrame:
    rows = history.diff_for_date(table(spark, root, "offer_snapshots"), day)
    return history.diff_details(rows, venues(spark, root), table(spark, root, "banks"))


def latest_diff_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_diff_counts(history.diff_all(table(spark, root, "offer_snapshots")))


def rerun_replace_slice(spark: SparkSession, root: str, day: str = "2026-02-10") -> DataFrame:
    """Store the snapshots by date, rerun ``day`` with a build that produced no offers, read back."""
    snaps = table(spark, root, "offer_snapshots")
    store = work_dir(spark, "snapshots")
    history.write_partitioned(snaps, store, "snapshot_date")
    no_offers = snaps.filter(F.lit(False))
    history.take_snapshot(no_offers, store, day)
    return spark.read.parquet(store).select("snapshot_date", "run_id", *history.FACT_COLUMNS)


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored diff summaries, without the dates they compare with."""
    return diff_summary_report(spark, root).drop("prev_snapshot_date")


def latest_run(spark: SparkSession, root: str,
               dates: tuple[str, ...] = ("2026-03-31", "2026-03-30", "2026-03-29")) -> DataFrame:
    return quality.latest_run(table(spark, root, "run_artifacts"), table(spark, root, "banks"), list(dates))


def quality_matrix(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_matrix(table(spark, root, "run_artifacts"), table(spark, root, "banks"))


def stage_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.stage_completeness(table(spark, root, "run_artifacts"), table(spark, root, "banks"))


def quality_gate_publish(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the run to publish; publish metadata is written for the chosen runs."""
    from promocat.sources.reports import write_publish_metadata
    choice = quality.publish_choice(table(spark, root, "run_artifacts"), table(spark, root, "banks"))
    write_publish_metadata(choice, work_dir(spark, "public"))
    return choice
