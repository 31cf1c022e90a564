"""Feed-level catalog jobs.  Each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables (``<root>/<table>.parquet``).
Parameters that a daily run would pass (a date, a source, a keyword) are
keyword arguments with the values of the standard daily report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.functions.days import canonical_weekday
from promocat.operators import fields, titles
from promocat.operators.dedup import keep_first, keep_latest, merge_offer_variants
from promocat.operators.rows import explode_places
from promocat.operators.venues import build_venues
from promocat.sources.tables import records, table, work_dir


def _filled(c: str) -> Column:
    """Not NULL and not the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw titles and their cleaned venue names."""
    titles_ = table(spark, root, "feed_records").select("title").filter("title IS NOT NULL").distinct()
    return titles.clean_titles(titles_)


def venue_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw titles with their normalized name and venue key."""
    titles_ = table(spark, root, "feed_records").select("title").filter("title IS NOT NULL").distinct()
    return titles.venue_keys(titles_).select("title", "normalized_name", "restaurant_id")


def filter_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Records kept after dropping blocked and NULL titles."""
    vocab = table(spark, root, "vocab_terms")
    return titles.filter_blocklist(records(spark, root, ["title"]), vocab)


def flag_chains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles with the chain flag."""
    vocab = table(spark, root, "vocab_terms")
    titles_ = table(spark, root, "feed_records").select("title").filter("title IS NOT NULL").distinct()
    return titles.flag_chains(titles_, vocab)


def classify_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, category) with the venue category."""
    vocab = table(spark, root, "vocab_terms")
    return titles.classify_category(titles.union_titles(table(spark, root, "feed_records")), vocab)


def classify_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, category) with the cuisine of snack venues."""
    vocab = table(spark, root, "vocab_terms")
    pairs = titles.classify_category(titles.union_titles(table(spark, root, "feed_records")), vocab)
    return titles.classify_cuisine(pairs, vocab).select("title", "category", "cuisine_type")


def union_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, category) over all sources."""
    return titles.union_titles(table(spark, root, "feed_records"))


def build_venues_job(spark: SparkSession, root: str) -> DataFrame:
    """The venue dimension built from every feed record, written and read back."""
    store = work_dir(spark, "venues")
    build_venues(table(spark, root, "feed_records"), table(spark, root, "vocab_terms")).write.parquet(store)
    return spark.read.parquet(store)


def distinct_titles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct titles per feed category (NULL is a group)."""
    feed = table(spark, root, "feed_records")
    return feed.groupBy("category").agg(F.count_distinct("title").alias("titles"))


def feed_coverage(spark: SparkSession, root: str, keyword: str = "tope", month: str = "2026-03") -> DataFrame:
    """Per source: records, and those with a cap, an expiry, a keyword, an expiry in ``month``."""
    feed = records(spark, root, ["source", "discount_cap", "expiration_date", "conditions"])
    return feed.groupBy("source").agg(
        F.count("*").alias("records"),
        F.count_if(_filled("discount_cap")).alias("with_cap"),
        F.count_if(_filled("expiration_date")).alias("with_expiry"),
        F.count_if(F.coalesce(F.lower("conditions").contains(keyword.lower()), F.lit(False))).alias("with_keyword"),
        F.count_if(F.coalesce(F.col("expiration_date").startswith(month), F.lit(False))).alias("expiry_in_month"))


def extract_discount(spark: SparkSession, root: str) -> DataFrame:
    """Whole-percent discount of every record."""
    feed = records(spark, root, ["discount_number", "discount_text", "description"])
    return fields.extract_discount(feed).select("record_id", "discount_pct")


def filter_valid_offers(spark: SparkSession, root: str) -> DataFrame:
    """Records with a positive discount and a title of at least three characters."""
    feed = records(spark, root, ["title", "discount_number", "discount_text", "description"])
    return fields.filter_valid_offers(fields.extract_discount(feed)).select("record_id", "discount_pct")


def extract_cap_currency(spark: SparkSession, root: str) -> DataFrame:
    """Cap and unlimited flag of every record in currency mode."""
    feed = records(spark, root, ["discount_cap", "conditions"])
    return fields.extract_cap(feed, mode="currency").select(
        "record_id", "discount_cap", "discount_cap_is_unlimited")


def extract_cap_number(spark: SparkSession, root: str) -> DataFrame:
    """Cap and unlimited flag of every record in number mode."""
    feed = records(spark, root, ["discount_cap", "conditions"])
    return fields.extract_cap(feed, mode="number").select(
        "record_id", "discount_cap", "discount_cap_is_unlimited")


def extract_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry date of every record: ISO field, else long-form date in the conditions."""
    feed = records(spark, root, ["expiration_date", "conditions"])
    return fields.extract_expiry(feed).select("record_id", "expiration_date")


def extract_expiry_loose(spark: SparkSession, root: str) -> DataFrame:
    """Expiry date of every record assembled from parts of its conditions."""
    feed = records(spark, root, ["conditions"])
    return fields.extract_expiry_loose(feed).select("record_id", "expiration_date")


def extract_expiry_month_end(spark: SparkSession, root: str, default_year: int = 2026) -> DataFrame:
    """Expiry date of every record as the end of the earliest month named."""
    feed = records(spark, root, ["conditions"])
    return fields.extract_expiry_month_end(feed, default_year=default_year).select("record_id", "expiration_date")


def canonical_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct printed day tokens of ``active_days`` and their day names."""
    tokens = (table(spark, root, "feed_records").select(F.explode("active_days").alias("token"))
              .filter("token IS NOT NULL").distinct())
    return tokens.withColumn("valid_days", canonical_weekday(F.col("token")))


def extract_place_token(spark: SparkSession, root: str, dash_source: str = "andino",
                        paren_source: str = "sur") -> DataFrame:
    """Place token of the dash-style and the parentheses-style source."""
    feed = records(spark, root, ["source", "location"],
                   where=F.col("source").isin(dash_source, paren_source) & F.col("location").isNotNull())
    token = F.when(F.col("source") == dash_source, fields.place_after_last_dash(F.col("location"))) \
             .otherwise(fields.place_in_parentheses(F.col("location")))
    return feed.select("record_id", "source", token.alias("place_token"))


def explode_places_job(spark: SparkSession, root: str, source: str = "pacifico") -> DataFrame:
    """One row per pipe-separated place of the source's records."""
    feed = records(spark, root, ["source", "location"], where=F.col("source") == source)
    return explode_places(feed, "location", "|").select("record_id", "pos", "place_token")


def extract_sections_job(spark: SparkSession, root: str, source: str = "litoral") -> DataFrame:
    """Venue line (3rd) and day line (4th) of the source's descriptions."""
    feed = records(spark, root, ["source", "description"],
                   where=(F.col("source") == source) & F.col("description").isNotNull())
    return fields.extract_sections(feed).select("record_id", "venue_line", "day_line")


def stamp_offers_job(spark: SparkSession, root: str, source: str = "austral") -> DataFrame:
    """Offer id, month name and run time of the source's records."""
    feed = records(spark, root, ["source", "dt", "title", "discount_text", "location", "recurrence"],
                   where=F.col("source") == source)
    return fields.stamp_offers(feed, source, ["title", "discount_text", "location", "recurrence"]) \
        .select("record_id", "offer_id", "valid_month", "scraped_at")


def keep_first_job(spark: SparkSession, root: str) -> DataFrame:
    """First record of each listing within each landed run."""
    keys = ["source", "dt", "run_id", "title", "discount_text", "location"]
    feed = records(spark, root, keys + ["record_pos"])
    return keep_first(feed, keys, ["record_pos", "record_id"]).select("record_id", *keys)


def keep_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest record per (source, title, discount text, location, recurrence, card)."""
    keys = ["source", "title", "discount_text", "location", "recurrence", "card_type"]
    feed = records(spark, root, keys + ["scraped_at"])
    return keep_latest(feed, keys, "scraped_at", "record_id").select("record_id", *keys, "scraped_at")


def sample_constrained_offers(spark: SparkSession, root: str, source: str = "andino", n: int = 5) -> DataFrame:
    """First ``n`` records of a source, in record order, that have a cap or an expiry."""
    feed = records(spark, root, ["source", "dt", "run_id", "record_pos", "title", "discount_cap",
                                 "expiration_date"], where=F.col("source") == source)
    return (feed.filter(_filled("discount_cap") | _filled("expiration_date"))
            .orderBy("dt", "run_id", "record_pos", "record_id").limit(n)
            .select("record_id", "title", "discount_cap", "expiration_date"))


def merge_offer_variants_job(spark: SparkSession, root: str, source: str = "norte") -> DataFrame:
    """Per-card listings of the source's latest run merged into one record each."""
    feed = records(spark, root, ["source", "dt", "run_id", "record_pos", "title", "location", "recurrence",
                                 "discount_text", "discount_cap", "conditions", "description",
                                 "expiration_date"], where=F.col("source") == source)
    latest = feed.groupBy().agg(F.max(F.struct("dt", "run_id")).alias("_run"))
    run = feed.join(F.broadcast(latest), (F.col("dt") == F.col("_run.dt")) & (F.col("run_id") == F.col("_run.run_id")),
                    "left_semi")
    return merge_offer_variants(run, ["title", "location", "recurrence", "discount_text", "discount_cap"])


def read_feed_tolerant_job(spark: SparkSession, root: str, source: str = "cordillera") -> DataFrame:
    """The source's records with the requested fields as text; absent fields are NULL."""
    from promocat.sources.feeds import select_tolerant
    feed = table(spark, root, "feed_records").filter(F.col("source") == source)
    return select_tolerant(feed, ["record_id"], ["title", "discount_cap", "card_type", "promo_code"])


def empty_feed_policy(spark: SparkSession, root: str, day: str = "2026-02-15",
                      allow_empty: tuple[str, ...] = ("litoral", "valle")) -> DataFrame:
    """Per expected source: records landed on ``day`` and ok / warn / fail."""
    from promocat.operators.quality import empty_feed_policy as policy
    feed = table(spark, root, "feed_records").filter(F.col("dt") == F.lit(day).cast("date"))
    return policy(feed, table(spark, root, "banks"), list(allow_empty))


def load_run(spark: SparkSession, root: str, day: str = "2026-02-15") -> DataFrame:
    """For each bank, the greatest run of ``day`` with its record count, or ``missing``."""
    from promocat.sources.feeds import load_run as load
    _, report = load(table(spark, root, "feed_records"), table(spark, root, "banks"), day)
    return report


def insert_missing_places_job(spark: SparkSession, root: str) -> DataFrame:
    """The gazetteer plus places named by feeds whose id is new."""
    from promocat.operators.places import insert_missing_places
    return insert_missing_places(table(spark, root, "places"), table(spark, root, "feed_records").select("commune"))


def match_place_exact(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commune texts looked up by exact folded name."""
    from promocat.operators import places
    texts = table(spark, root, "feed_records").select("commune").filter("commune IS NOT NULL").distinct()
    return places.match_place_exact(texts, table(spark, root, "places"), "commune")


def match_place_longest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct location texts with the longest contained place name."""
    from promocat.operators import places
    texts = table(spark, root, "feed_records").select("location").filter("location IS NOT NULL").distinct()
    return places.match_place_longest(texts, table(spark, root, "places"), "location")


def match_place_either_way(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses matched to a place whose name contains them or is contained in them."""
    from promocat.operators import places
    texts = table(spark, root, "feed_records").select("address").filter("address IS NOT NULL").distinct()
    return places.match_place_either_way(texts, table(spark, root, "places"), "address")


def match_places_outer(spark: SparkSession, root: str) -> DataFrame:
    """Every place (name of five or more characters) named in each location text; default otherwise."""
    from promocat.operators import places
    texts = table(spark, root, "feed_records").select("location").filter("location IS NOT NULL")
    return places.match_places_outer(texts, table(spark, root, "places"), "location")


def match_places_inner(spark: SparkSession, root: str, source: str = "litoral") -> DataFrame:
    """The source's location texts joined to every contained place name of six or more characters."""
    from promocat.operators import places
    texts = table(spark, root, "feed_records").filter(F.col("source") == source) \
        .select("location").filter("location IS NOT NULL")
    return places.match_places_inner(texts, table(spark, root, "places"), "location")
