"""Jobs of the daily build and its parts, and page extraction jobs.  Each takes ``(spark, root)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.functions.days import parse_day_label
from promocat.operators import pages as pg, quality, titles
from promocat.operators.places import DEFAULT_PLACE, EVERY_BRANCH, match_place_exact, match_place_longest
from promocat.operators.source_offers import section_branches
from promocat.plans import build, source_jobs
from promocat.sources.tables import records, table

SLUG_PREFIXES = ["40", "sog"]  # promotions that stand before a venue's name in page addresses


def daily_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """The whole build of the latest day's runs (see ``build.daily_catalog_build``)."""
    return build.daily_catalog_build(spark, root)


def normalize_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored day label with its final normalized label."""
    labels = table(spark, root, "offer_snapshots").select("valid_days").distinct()
    return labels.withColumn("label", parse_day_label(F.col("valid_days"))["label"])


def explode_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """One row per weekday of each record: its day list, else the phrases (ranges may wrap past
    Sunday) and mentions in the first of its texts that has any, else every day."""
    from promocat.operators.rows import text_days, token_days
    feed = records(spark, root, ["active_days", "recurrence", "validity", "description"])
    # Sources that print a text block have a line of days in it, before the terms.
    lines = F.transform(F.split("description", "\n"), text_days)
    printed = F.coalesce(text_days(F.col("recurrence")), text_days(F.col("validity")), F.get(F.array_compact(lines), F.lit(0)))
    days = F.coalesce(token_days(F.col("active_days")), printed, F.array(*[F.lit(d) for d in build.WEEKDAYS]))
    return feed.select("record_id", F.posexplode(days).alias("pos", "day"))


def classify_card(spark: SparkSession, root: str) -> DataFrame:
    """Card type of every record from its printed card code, card names or terms."""
    feed = records(spark, root, ["source", "card_type", "card_types", "conditions", "description"])
    rows = feed.select("record_id", "source", F.col("card_type").alias("_card_code"),
                       F.concat_ws(" ", "card_type", F.array_join("card_types", " "), "conditions",
                                   "description").alias("_card_text"))
    return build.card_choice(rows, table(spark, root, "card_types")).select("record_id", "source", "card_type_id")


def repair_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles without a leading weekday prefix or a trailing day or month tail."""
    t = table(spark, root, "feed_records").select("title").filter("title IS NOT NULL").distinct()
    return t.select("title", titles.strip_day_affixes(F.col("title")).alias("repaired_title"))


def resolve_location(spark: SparkSession, root: str) -> DataFrame:
    """Places of every record's offers by the rules of its source: title and chain, keywords, place names, default."""
    found = [source_jobs.source_offers(spark, root, source).select("record_id", F.lit(source).alias("source"), "location_id")
             for source in source_jobs.SOURCES]
    return reduce(DataFrame.unionByName, found).distinct()


def route_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Two-pass places: comma tokens matched exactly; titles with no matched token go to a
    fallback (longest place in the description, else every branch for chains, else the
    default) and rejoin the matched ones."""
    feed = records(spark, root, ["source", "title", "location", "description"])
    places = table(spark, root, "places")
    tokens = feed.select("record_id", "title", F.explode(F.split("location", "[,|/]")).alias("_tok")) \
        .withColumn("place_token", F.trim("_tok")).filter(F.lower("place_token") != "varios")
    exact = match_place_exact(tokens.select("place_token").distinct(), places, "place_token")
    matched = tokens.join(exact, "place_token").filter(F.col("location_id").isNotNull())
    matched_titles = matched.select("title").distinct()
    rest = feed.join(matched_titles, "title", "left_anti")
    fallback = match_place_longest(rest.select("record_id", "title", "description"), places, "description")
    chains = titles.flag_chains(rest.select("title").distinct(), table(spark, root, "vocab_terms"))
    fallback = fallback.join(chains, "title", "left").select(
        "record_id", F.lit(None).cast("string").alias("place_token"),
        F.coalesce("location_id", F.when(F.col("is_chain"), F.lit(EVERY_BRANCH)), F.lit(DEFAULT_PLACE))
        .alias("location_id"), F.lit("fallback").alias("route"))
    first = matched.select("record_id", "place_token", "location_id", F.lit("matched").alias("route"))
    return first.unionByName(fallback)


def explode_branches(spark: SparkSession, root: str) -> DataFrame:
    """One row per branch: structured branches (their own days replace the offer's), an address with digits split on
    `` y ``, the branches that a section of the page text lists, or the single place."""
    feed = records(spark, root, ["source", "location", "address", "location_details", "active_days", "raw_text"])
    offer_days = F.array_join("active_days", ",")
    at = lambda name, days=offer_days: F.struct(name.alias("location"), days.alias("days"))
    structured = F.transform(F.filter("location_details", lambda b: b["location"].isNotNull()),
                             lambda b: at(b["location"], F.coalesce(b["days"], offer_days)))
    joined = F.when(F.col("address").rlike("[0-9]") & F.col("address").rlike(r"\s+y\s+"),
                    F.transform(F.split("address", r"\s+y\s+", 2), lambda name: at(name)))
    section = F.transform(section_branches(F.col("raw_text")), lambda name: at(name))
    several = F.get(F.filter(F.array(structured, joined, section), lambda found: F.size(found) > 0), F.lit(0))
    return (feed.select("record_id", several.isNotNull().alias("is_multi"),
                        F.posexplode(F.coalesce(several, F.array(at(F.col("location"))))).alias("branch_pos", "_b"))
            .select("record_id", "branch_pos", "_b.location", "_b.days", "is_multi"))


def quality_checks(spark: SparkSession, root: str, allow_empty: tuple[str, ...] = ("litoral", "valle")) -> DataFrame:
    """Checks M1-M7 per source and day: offers stored that day, and the records of the day's last run."""
    snaps = table(spark, root, "offer_snapshots").withColumnRenamed("snapshot_date", "dt")
    runs = quality.feed_run_stats(table(spark, root, "feed_records"))
    checks = quality.quality_checks(snaps, ["bank_id", "dt", "run_id"], list(allow_empty), runs=runs)
    return checks.select("bank_id", "dt", "run_id", "record_count", F.explode("checks").alias("check", "_r"),
                         "passed").select("bank_id", "dt", "run_id", "record_count", "check", "_r.status",
                                          "_r.detail", "passed")


def extract_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    return pg.extract_detail_pages(table(spark, root, "page_store"))


def extract_terms(spark: SparkSession, root: str) -> DataFrame:
    return pg.extract_terms(table(spark, root, "page_store"))


def select_branch_list(spark: SparkSession, root: str) -> DataFrame:
    return pg.select_branch_list(pg.page_lists(table(spark, root, "page_store")), table(spark, root, "places"))


def extract_branch_days(spark: SparkSession, root: str) -> DataFrame:
    pages = table(spark, root, "page_store")
    items = pg.page_lists(pages)
    chosen = pg.select_branch_list(items, table(spark, root, "places")).select("page_id", "list_pos")
    return pg.extract_branch_days(items.join(chosen, ["page_id", "list_pos"], "left_semi"))


def extract_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses on stored detail pages without a branch list and on the pages of single venues, which have none."""
    pages = table(spark, root, "page_store")
    items = pg.page_lists(pages)
    with_list = pg.select_branch_list(items, table(spark, root, "places")).select("page_id")
    details = pg.extract_detail_pages(pages).join(with_list, "page_id", "left_anti")
    venues = pg.extract_detail_pages(table(spark, root, "venue_pages").withColumn("page_kind", F.lit("detail")))
    return pg.extract_addresses(details.unionByName(venues))


def discover_names(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return pg.discover_names(table(spark, root, "page_store"), limit=limit)


def resolve_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the venues on listing cards; a page that shows no offer is none of theirs."""
    pages = table(spark, root, "page_store")
    shown = table(spark, root, "venue_pages").filter(pg.detail_banner(F.col("html")) != "")
    prefixes = spark.createDataFrame(list(enumerate(SLUG_PREFIXES)), "position long, prefix string")
    places = table(spark, root, "places").select(F.lit(len(SLUG_PREFIXES)).cast("long").alias("position"), F.col("commune").alias("suffix"))
    return pg.resolve_slugs(pg.discover_names(pages).select("name").distinct(), pages.unionByName(shown, allowMissingColumns=True),
                            prefixes.unionByName(places, allowMissingColumns=True))


def match_names_to_cards(spark: SparkSession, root: str) -> DataFrame:
    pages = table(spark, root, "page_store")
    names = pg.discover_names(pages).select("name").distinct()
    unresolved = names.join(resolve_slugs(spark, root).select("name"), "name", "left_anti")
    return pg.match_names_to_cards(unresolved, pg.extract_listing_cards(pages))


def catalog_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Offer facts built from the stored listing, terms and detail pages."""
    from promocat.plans.page_catalog import catalog_from_pages as build_from_pages
    from promocat.sources.tables import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return build_from_pages(table(spark, root, "page_store"), table(spark, root, "places"),
                            table(spark, root, "card_types"), table(spark, root, "vocab_terms"))
