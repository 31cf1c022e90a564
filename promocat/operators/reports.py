"""Catalog and audit reports over the current offers.

The current offers are the rows of the latest snapshot date.  Dimensions are
plain joins, which Spark broadcasts when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promocat.functions.text import trim_blanks

CATALOG_COLUMNS = ["offer_id", "bank_name", "title", "discount_pct", "valid_days", "location", "card_type",
                   "discount_cap"]


def offer_catalog(offers: DataFrame, banks: DataFrame, places: DataFrame, cards: DataFrame,
                  venues: DataFrame) -> DataFrame:
    """Inner star join: bank name, venue name as title, place name, card name."""
    b = banks.select("bank_id", "bank_name")
    p = places.select(F.col("location_id"), F.col("commune").alias("location"))
    c = cards.select("card_type_id", F.col("card_name").alias("card_type"))
    v = venues.select("restaurant_id", F.col("name").alias("title"))
    return (offers.join(b, "bank_id").join(p, "location_id").join(c, "card_type_id").join(v, "restaurant_id")
            .select(*CATALOG_COLUMNS))


def search_catalog(catalog: DataFrame, bank: str | None = None, title: str | None = None,
                   place: str | None = None, cards: list[str] | None = None,
                   days: list[str] | None = None) -> DataFrame:
    """Optional filters combined with AND; title and place are case-insensitive regexes.

    A NULL in a tested column never matches.  Being a lazy filter on the star
    join, the bank and day tests reach the offer scan.
    """
    out = catalog
    if bank is not None:
        out = out.filter(F.col("bank_name") == bank)
    if title is not None:
        out = out.filter(F.col("title").rlike(f"(?i){title}"))
    if place is not None:
        out = out.filter(F.col("location").rlike(f"(?i){place}"))
    if cards:
        out = out.filter(F.col("card_type").isin(*cards))
    if days:
        out = out.filter(F.col("valid_days").isin(*days))
    return out


def catalog_totals(venues: DataFrame, offers: DataFrame) -> DataFrame:
    """One row: venues, chain venues and distinct current offers.

    Both inputs go through one aggregation over their union, so no join is needed.
    """
    rows = venues.select(F.lit(True).alias("_venue"), F.col("is_chain"),
                         F.lit(None).cast("string").alias("offer_id")).unionByName(
        offers.select(F.lit(False).alias("_venue"), F.lit(None).cast("boolean").alias("is_chain"), "offer_id"))
    return rows.agg(F.count_if(F.col("_venue")).alias("venues"),
                    F.count_if(F.col("_venue") & F.col("is_chain")).alias("chains"),
                    F.count_distinct("offer_id").alias("offers"))


def offers_by_bank(offers: DataFrame, banks: DataFrame) -> DataFrame:
    """Current offers per bank name, largest first, then by name."""
    b = banks.select("bank_id", "bank_name")
    return (offers.join(b, "bank_id").groupBy("bank_name").agg(F.count_distinct("offer_id").alias("offers"))
            .orderBy(F.col("offers").desc(), F.col("bank_name").asc()))


def offers_by_card(offers: DataFrame, banks: DataFrame, cards: DataFrame) -> DataFrame:
    """Current offers per (bank name, card name); offers without a card drop."""
    b = banks.select("bank_id", "bank_name")
    c = cards.select("card_type_id", "card_name")
    return (offers.join(b, "bank_id").join(c, "card_type_id")
            .groupBy("bank_name", "card_name").agg(F.count_distinct("offer_id").alias("offers"))
            .orderBy(F.col("bank_name").asc(), F.col("offers").desc(), F.col("card_name").asc()))


def catalog_facets(catalog: DataFrame) -> DataFrame:
    """Sorted distinct values for the filter menus: banks, cards and non-empty day labels."""
    facets = F.array(
        F.struct(F.lit("bank").alias("facet"), F.col("bank_name").alias("value")),
        F.struct(F.lit("card").alias("facet"), F.col("card_type").alias("value")),
        F.struct(F.lit("days").alias("facet"),
                 F.when(trim_blanks(F.col("valid_days")) != "", F.col("valid_days")).alias("value")))
    return (catalog.select(F.explode(facets).alias("_f")).select("_f.facet", "_f.value")
            .filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value"))


def venue_offers_top(offers: DataFrame, venues: DataFrame, banks: DataFrame, places: DataFrame,
                     patterns: list[str], n: int = 20) -> DataFrame:
    """First ``n`` current offers of venues whose name contains a pattern (case-insensitive),
    by venue name, bank name and offer id.  Places join left."""
    v = venues.select("restaurant_id", F.col("name").alias("venue"))
    cond = None
    for p in patterns:
        c = F.lower(F.col("venue")).contains(p.lower())
        cond = c if cond is None else cond | c
    b = banks.select("bank_id", "bank_name")
    pl = places.select("location_id", F.col("commune").alias("location"))
    return (offers.join(v.filter(cond), "restaurant_id").join(b, "bank_id").join(pl, "location_id", "left")
            .orderBy("venue", "bank_name", "offer_id").limit(n)
            .select("offer_id", "venue", "bank_name", "location", "discount_pct"))
