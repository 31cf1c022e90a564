"""Offer facts of single sources, built from every run that the feed holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators.source_offers import SOURCES
from promocat.sources.tables import records, table

RUN = ["dt", "run_id"]


def source_offers(spark: SparkSession, root: str, source: str) -> DataFrame:
    """All offer facts of ``source``; a record landed twice counts once."""
    build, columns = SOURCES[source]
    feed = records(spark, root, [*RUN, "record_pos", *columns], F.col("source") == source)
    return build(feed, table(spark, root, "places"), table(spark, root, "vocab_terms"))


def offers_poniente(spark: SparkSession, root: str) -> DataFrame:
    """Offers from free-text descriptions, one row per address and day."""
    return source_offers(spark, root, "poniente").select(
        "record_id", "address", "valid_days", *RUN, "location_id", "restaurant_id", "discount_pct")


def offers_oriente(spark: SparkSession, root: str) -> DataFrame:
    """Offers at their listed places, else at the place of a second pass."""
    return source_offers(spark, root, "oriente").select(
        "record_id", "location_id", *RUN, "valid_days", "restaurant_id", "discount_pct")


def offers_central(spark: SparkSession, root: str) -> DataFrame:
    """Offers per branch, from branch lists, joined addresses or sections of the page text."""
    return source_offers(spark, root, "central").select(
        "record_id", "branch", "valid_days", *RUN, "location_id", "discount_pct")


def offers_cordillera(spark: SparkSession, root: str) -> DataFrame:
    """Offers at every place that matches, with card groups; the newest listing stays."""
    return source_offers(spark, root, "cordillera").select(
        "record_id", "location_id", "valid_days", *RUN, "restaurant_id", "card_group", "discount_pct")


def offers_norte(spark: SparkSession, root: str) -> DataFrame:
    """Offers merged from listings that differ only by card."""
    return source_offers(spark, root, "norte").select(
        *RUN, "title", "location", "location_id", "valid_days", "discount_pct", "records", "card_group")


def offers_litoral(spark: SparkSession, root: str) -> DataFrame:
    """Offers read from the lines of a text block, at every place it names."""
    return source_offers(spark, root, "litoral").select(
        "record_id", "location_id", "valid_days", *RUN, "title", "card_group", "discount_pct")


def offers_andino(spark: SparkSession, root: str) -> DataFrame:
    """Offers from day lists, with a usual discount by card."""
    return source_offers(spark, root, "andino").select(
        "record_id", "valid_days", *RUN, "restaurant_id", "location_id", "card_group", "discount_pct")


def offers_pacifico(spark: SparkSession, root: str) -> DataFrame:
    """Offers for every listed place and every day of their validity."""
    return source_offers(spark, root, "pacifico").select(
        "record_id", "place_token", "valid_days", *RUN, "restaurant_id", "location_id", "discount_pct", "discount_cap")


def offers_austral(spark: SparkSession, root: str) -> DataFrame:
    """Offers per dash-separated place, ending with a month."""
    return source_offers(spark, root, "austral").select(
        "record_id", "address", "valid_days", *RUN, "restaurant_id", "location_id", "discount_pct", "discount_cap", "expiration_date")


def offers_valle(spark: SparkSession, root: str) -> DataFrame:
    """Offers whose terms tell days and places before the shorter fields."""
    return source_offers(spark, root, "valle").select(
        "record_id", "valid_days", *RUN, "restaurant_id", "location_id", "discount_pct", "discount_cap")


def offers_sur(spark: SparkSession, root: str) -> DataFrame:
    """Offers for each commune in parentheses and each day of a list or phrase."""
    return source_offers(spark, root, "sur").select(
        "record_id", "location_id", "valid_days", *RUN, "restaurant_id", "discount_pct")
