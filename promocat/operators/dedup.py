"""Deduplication and merging: first or newest row per key, identical offers, card variants.

Top-1-per-key uses ``row_number() == 1``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot key (one chain brand holds a
tenth of the rows) is already cut down to one row per map task when it reaches
the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the smallest by ``order``."""
    return _first_per_key(df, keys, [F.col(c).asc_nulls_last() for c in order])


def keep_latest(df: DataFrame, keys: list[str], ts: str, tiebreak: str) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the greatest ``ts``, ties to the greatest ``tiebreak``."""
    return _first_per_key(df, keys, [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()])


def dedupe_identical_offers(offers: DataFrame,
                            keys: tuple[str, ...] = ("bank_id", "discount_pct", "valid_days",
                                                     "restaurant_id", "location_id"),
                            pick: str = "offer_id") -> DataFrame:
    """One offer per business key (NULLs equal): the one with the smallest ``pick``."""
    return keep_first(offers, list(keys), [pick])


def collapse_chain_branches(offers: DataFrame, chain_venues: DataFrame,
                            every_branch: str = "all") -> DataFrame:
    """Move chain venues' offers to the every-branch place and keep one per offer key.

    ``chain_venues`` holds the ``restaurant_id`` of chain venues.  Other offers
    are unchanged.  Among collapsed rows the smallest ``offer_id`` is kept.
    """
    chains = chain_venues.select("restaurant_id").distinct().withColumn("_chain", F.lit(True))
    marked = offers.join(chains, "restaurant_id", "left")
    moved = marked.withColumn("location_id", F.when(F.col("_chain"), F.lit(every_branch))
                              .otherwise(F.col("location_id")))
    keys = ["bank_id", "restaurant_id", "card_type_id", "valid_days", "discount_pct", "discount_cap",
            "location_id"]
    chain_rows = keep_first(moved.filter(F.col("_chain")), keys, ["offer_id"])
    other = moved.filter(F.col("_chain").isNull())
    return chain_rows.unionByName(other).drop("_chain").select(*offers.columns)


def merge_offer_variants(df: DataFrame, keys: list[str], text_a: str = "conditions",
                         text_b: str = "description", expiry: str = "expiration_date",
                         order: tuple[str, ...] = ("record_pos", "record_id")) -> DataFrame:
    """Merge per-card listings of one offer (same ``keys``, NULLs equal) into one row.

    ``merged_text`` joins ``text_a || ' ' || text_b`` in record order with
    ``' | '``; a row adds nothing when either part is NULL.  ``records`` counts
    the rows and ``max_expiration`` is the greatest expiry text.
    """
    joined = F.concat(F.col(text_a), F.lit(" "), F.col(text_b))
    order_sql = ", ".join(order)
    return (df.withColumn("_merged", joined)
            .groupBy(*keys)
            .agg(F.count("*").alias("records"),
                 F.expr(f"listagg(_merged, ' | ') WITHIN GROUP (ORDER BY {order_sql})").alias("merged_text"),
                 F.max(expiry).alias("max_expiration")))
