"""The venue dimension: build, merge a later batch, purge blocked venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promocat.operators import titles

# Record order inside the feed: the first record of a venue is the smallest.
RECORD_ORDER = ["source", "dt", "run_id", "record_pos", "record_id"]
VENUE_COLUMNS = ["restaurant_id", "normalized_name", "name", "category", "cuisine_type", "is_chain"]


def build_venues(feed: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per venue key: first record's name, category and cuisine; chain if any title is.

    The first record is the smallest by (source, dt, run_id, record_pos,
    record_id).  Records are first reduced to one row per distinct (title,
    category) holding that pair's first record, a partial aggregate that keeps
    a hot title cheap.  The blocklist, venue key, chain flag, category and
    cuisine are then computed once per pair against the broadcast
    vocabularies, and one more aggregate picks each venue's first pair:
    two shuffles in all, none of them of raw records.
    """
    first_of_pair = (feed.filter(F.col("title").isNotNull())
                     .groupBy("title", "category").agg(F.min(F.struct(*RECORD_ORDER)).alias("_first")))
    pairs = titles.with_terms(first_of_pair, vocab, "blocklist", "chain", "chain_exception",
                              *[k for k, _ in titles.CATEGORY_RULES], "cuisine")
    pairs = pairs.filter(~titles.any_term("blocklist", F.col("title"), F.lower))
    keyed = (titles.venue_keys(pairs)
             .withColumn("_chain", titles.chain_flag())
             .withColumn("venue_category", titles.category_of())
             .withColumn("cuisine_type", titles.cuisine_of()))
    per_venue = keyed.groupBy("restaurant_id").agg(
        F.min(F.struct("_first", "title", "normalized_name", "venue_category", "cuisine_type")).alias("_w"),
        F.max("_chain").alias("is_chain"))
    # Every empty name shares one key, md5(''); that group is dropped here, after the
    # aggregates, so the optimizer cannot push the name test down onto every record.
    return per_venue.filter(F.col("_w.normalized_name") != "").select(
        "restaurant_id", F.col("_w.normalized_name").alias("normalized_name"),
        titles.clean_name(F.col("_w.title")).alias("name"), F.col("_w.venue_category").alias("category"),
        F.col("_w.cuisine_type").alias("cuisine_type"), "is_chain")


def upsert_venues(earlier: DataFrame, later: DataFrame, key: str = "restaurant_id",
                  keep: tuple[str, ...] = ("normalized_name", "name"),
                  update: tuple[str, ...] = ("category", "cuisine_type", "is_chain")) -> DataFrame:
    """Merge ``later`` into ``earlier``: new keys inserted; for known keys the ``keep``
    columns stay and the ``update`` columns take the later value, even NULL.

    A presence marker decides, not ``coalesce``, so a later NULL does overwrite.
    The result is a new frame; the caller writes it to a new location.
    """
    a = earlier.withColumn("_in_a", F.lit(True)).alias("a")
    b = later.withColumn("_in_b", F.lit(True)).alias("b")
    joined = a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full_outer")
    in_a, in_b = F.col("a._in_a").isNotNull(), F.col("b._in_b").isNotNull()
    cols = [F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key)]
    for c in keep:
        cols.append(F.when(in_a, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    for c in update:
        cols.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c))
    order = [c for c in earlier.columns if c in {key, *keep, *update}]
    return joined.select(*cols).select(*order)


def blocked_venue_ids(feed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Venue keys of every feed title that the blocklist drops for a term."""
    blocked = titles.blocked_titles(feed.select("title").distinct(), vocab)
    return titles.venue_keys(blocked).select("restaurant_id").distinct()


def purge_venues(offers: DataFrame, blocked_ids: DataFrame) -> DataFrame:
    """Offers whose venue is not blocked; offers without a venue are kept."""
    return offers.join(blocked_ids, "restaurant_id", "left_anti")


def link_names(venues: DataFrame, least: int = 8) -> DataFrame:
    """The plain venue that each decorated or branch spelling belongs to.

    A venue's root is the shortest name of at least ``least`` characters inside its own, the first in byte order of
    equally short ones; a venue without such a name is its own root.  Names are looked up by one group of ``least``
    characters each, the one that the fewest names have, so that a frequent beginning does not pair all names with all.
    """
    names = venues.select("restaurant_id", "normalized_name")
    places = F.sequence(F.lit(1), F.length("normalized_name") - (least - 1))
    groups = (names.filter(F.length("normalized_name") >= least)
              .select("*", F.explode(F.array_distinct(F.transform(places, lambda i: F.substring(F.col("normalized_name"), i, F.lit(least))))).alias("_group")))
    counts = groups.groupBy("_group").agg(F.count("*").alias("_n"))
    rarest = groups.join(counts, "_group").groupBy(F.col("restaurant_id").alias("root_id"), F.col("normalized_name").alias("_root")) \
        .agg(F.min(F.struct("_n", "_group"))["_group"].alias("_group"))
    found = groups.join(rarest, "_group").filter(F.col("normalized_name").contains(F.col("_root")))
    roots = found.groupBy("restaurant_id").agg(F.min(F.struct(F.length("_root"), "_root", "root_id"))["root_id"].alias("root_id"))
    linked = names.join(roots, "restaurant_id", "left").withColumn("root_id", F.coalesce("root_id", "restaurant_id"))
    return linked.join(linked.groupBy("root_id").agg(F.count("*").alias("variants")), "root_id").select(
        "restaurant_id", "normalized_name", "root_id", "variants")
