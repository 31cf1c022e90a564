"""The daily catalog build: one run's feeds to venues and offer facts.

The records of the run are loaded once and stored.  Each source's own function (see ``source_offers``) turns its records
into offers; a ``SourceSpec`` says where the source prints caps, expiry dates, cards and terms.  Pages have specs too,
and ``normalize_sources`` reads their places, days and discounts by them.  Offer ids hash the source and the fields by
which it tells offers apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promocat.functions.days import EVERY_DAY, UNKNOWN_DAYS, WEEKDAYS, parse_day_label
from promocat.functions.text import fold, trim_blanks
from promocat.operators import fields, history, overrides, quality, source_offers, titles
from promocat.operators.places import DEFAULT_PLACE, EVERY_BRANCH, match_place_exact, match_place_longest
from promocat.operators.rows import text_days, token_days
from promocat.operators.venues import build_venues
from promocat.sources.tables import table, work_dir

FACT_COLUMNS = ["offer_id", "restaurant_id", "bank_id", "card_type_id", "location_id", "valid_days",
                "discount_pct", "conditions", "valid_month", "source_url", "image_url", "address", "discount_cap",
                "discount_cap_is_unlimited", "expiration_date", "scraped_at"]
RECORD_ORDER = ["record_pos", "record_id"]

# Short card codes printed by some sources, with the card-name word they stand for.
CARD_CODES = {"BLK": "black", "TD": "debito", "CJ": "joven", "PLT": "platinum", "TC": "credito"}


@dataclass(frozen=True)
class SourceSpec:
    """Where one source prints each offer field."""

    source: str | None
    day_texts: tuple[str, ...] = ("recurrence",)
    day_list: str | None = None
    explode_days: bool = True
    no_days: str | None = EVERY_DAY
    place_text: str = "location"
    place_split: str | None = None
    place_style: str = "whole"
    discount_number: str | None = None
    discount_text: str | None = "discount_text"
    discount_extra: str | None = None
    cap_mode: str = "currency"
    cap_field: str | None = "discount_cap"
    cap_texts: tuple[str, ...] = ("conditions",)
    expiry: str = "iso"
    expiry_field: str | None = "expiration_date"
    expiry_text: str | None = "conditions"
    card_texts: tuple[str, ...] = ("conditions",)
    terms: tuple[str, ...] = ("conditions",)
    title_line: int | None = None
    day_line: int | None = None
    merge_variants: bool = False
    allow_zero: bool = False
    any_discount: bool = False
    branches: str | None = None
    place_fallback: str | None = None
    id_fields: tuple[str, ...] = ("title", "discount_text", "location_id", "valid_days")
    record_kind: str | None = None


# The eleven sources of the catalog, each with its own print layout.
SOURCES = [
    SourceSpec("andino", day_list="active_days", place_style="dash", discount_extra="recurrence",
               id_fields=("title", "discount_text", "conditions", "location", "day_text")),
    SourceSpec("pacifico", day_texts=("validity",), place_split="|", cap_mode="field", cap_texts=(),
               expiry="loose", expiry_field=None, expiry_text="expiration_date", card_texts=(), terms=(),
               id_fields=("title", "discount_text", "place_token", "valid_days")),
    SourceSpec("cordillera", cap_mode="number", card_texts=("card_type", "conditions"), allow_zero=True,
               id_fields=("title", "discount_text", "location_id", "valid_days")),
    SourceSpec("litoral", day_texts=("day_line", "description"), no_days=None, title_line=3, day_line=4,
               cap_field=None, cap_texts=("description",), expiry_field=None, expiry_text="description",
               card_texts=("description",), terms=("description",),
               id_fields=("title", "discount_text", "location_id", "valid_days")),
    SourceSpec("austral", day_texts=("recurrence", "conditions"), no_days=None, place_split=" - ",
               cap_field=None, expiry="month_end", expiry_field=None,
               id_fields=("title", "discount_text", "place_token", "valid_days")),
    SourceSpec("central", day_list="active_days", day_texts=("validity",), place_text="address",
               discount_number="discount_number", discount_text="discount_number", cap_field=None,
               cap_texts=("raw_text",), expiry_field=None, expiry_text="validity", card_texts=("card_list",),
               terms=("raw_text",), branches="location_details",
               id_fields=("title", "discount_text", "card_list", "valid_days", "location", "address", "place_token")),
    SourceSpec("valle", day_texts=("conditions", "recurrence"), no_days=UNKNOWN_DAYS, place_text="conditions",
               cap_mode="number", id_fields=("title", "discount_text", "address", "valid_days")),
    SourceSpec("norte", day_texts=("recurrence", "description"), place_text="commune", merge_variants=True, any_discount=True,
               cap_field=None, cap_texts=("merged_text",), expiry_text="merged_text", card_texts=("merged_text",),
               terms=("merged_text",), id_fields=("title", "discount_text", "valid_days", "location")),
    SourceSpec("sur", day_list="active_days", place_style="parentheses", place_split="/",
               id_fields=("title", "discount_text", "day_text", "location_id")),
    SourceSpec("oriente", explode_days=False, place_split=",", place_fallback="description", discount_number="discount_number",
               cap_mode="pass", expiry="loose", expiry_field=None, card_texts=("card_type", "description"),
               id_fields=("title", "discount_text", "card_type_id", "location_id", "recurrence")),
    SourceSpec("poniente", day_texts=("description",), place_split=" | ", place_style="first_line_comma",
               discount_extra="description", cap_texts=("description",), expiry_text="description",
               card_texts=("description",), terms=("description",),
               id_fields=("title", "discount_text", "description", "place_token", "valid_days")),
]


def _text(cols: tuple[str, ...]) -> Column:
    """The named text columns joined with blanks (NULLs skipped); NULL when all are NULL."""
    if not cols:
        return F.lit(None).cast("string")
    joined = F.concat_ws(" ", *[F.col(c) for c in cols])
    return F.when(F.coalesce(*[F.col(c) for c in cols]).isNotNull(), joined)


def _place_tokens(spec: SourceSpec) -> Column:
    """Array of place texts of a record in the source's style."""
    loc = F.col(spec.place_text)
    if spec.place_style == "dash":
        loc = fields.place_after_last_dash(loc)
    elif spec.place_style == "parentheses":
        loc = F.coalesce(fields.place_in_parentheses(loc), loc)
    if spec.place_split is None:
        return F.array(loc)
    import re
    pieces = F.split(loc, re.escape(spec.place_split), -1)
    if spec.place_style == "first_line_comma":
        pieces = F.transform(pieces, lambda p: trim_blanks(F.substring_index(F.split(p, "\n")[0], ",", -1)))
    else:
        pieces = F.transform(pieces, trim_blanks)
    return F.filter(pieces, lambda p: ~F.lower(p).isin("varios", "ver sitio"))


def _merge_variants(df: DataFrame) -> DataFrame:
    """Per-card listings of one offer merged into one row (first record's fields, joined terms)."""
    keys = ["title", "location", "recurrence", "discount_text", "discount_cap"]
    others = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*RECORD_ORDER, *[F.col(c).alias(f"_v_{c}") for c in others if c not in RECORD_ORDER]))
    merged = F.expr("listagg(concat(conditions, ' ', description), ' | ') WITHIN GROUP "
                    "(ORDER BY record_pos, record_id)")
    out = df.groupBy(*keys).agg(first.alias("_first"), merged.alias("merged_text"),
                                F.max("expiration_date").alias("_max_exp"))
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in RECORD_ORDER]
    cols += [F.col(f"_first._v_{c}").alias(c) for c in others if c not in RECORD_ORDER and c != "expiration_date"]
    return out.select(*cols, F.col("_max_exp").alias("expiration_date"), "merged_text")


def card_choice(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``card_type_id``: the bank's card whose name word appears first in ``_card_text``
    (a printed code such as ``BLK`` in ``_card_code`` counts as its word first), else
    the bank's first card by tier.

    The bank's cards travel as one small array per bank on a broadcast join, so
    offers are never shuffled for this step.
    """
    key = F.lower(fold(F.element_at(F.split(F.col("card_name"), " "), -1)))
    per_bank = (cards.select("bank_id", "card_type_id", "tier", key.alias("_word"))
                     .groupBy(F.col("bank_id").alias("_card_bank")).agg(
                         F.sort_array(F.collect_list(F.struct(F.coalesce("tier", F.lit(1 << 30)).alias("t"),
                                                              "card_type_id", "_word"))).alias("_cards")))
    text = F.coalesce(F.lower(fold(F.col("_card_text"))), F.lit(""))
    code_word = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in CARD_CODES.items() for x in kv]),
                                            F.upper(trim_blanks(F.col("_card_code")))), F.lit("\u0000"))
    with_cards = df.join(per_bank, df["source"] == per_bank["_card_bank"], "left").drop("_card_bank")
    hits = F.filter(F.col("_cards"), lambda c: (c["_word"] == code_word) | (F.position(c["_word"], text) > 0))
    ranked = F.array_sort(F.transform(hits, lambda c: F.struct(
        F.when(c["_word"] == code_word, F.lit(0)).otherwise(F.position(c["_word"], text)).alias("p"),
        c["card_type_id"].alias("id"))))
    chosen = F.coalesce(F.try_element_at(ranked, F.lit(1))["id"],
                        F.try_element_at(F.col("_cards"), F.lit(1))["card_type_id"])
    return with_cards.withColumn("card_type_id", chosen).drop("_cards")


# Placeholders in the identity parts for values known only after place and card resolution.
_LOCATION_PART = "\u0001location_id"
_CARD_PART = "\u0001card_type_id"
_DAYS_PART = "\u0001valid_days"


def with_days(rows: DataFrame) -> DataFrame:
    """One row per valid day of each record (see ``source_records``).

    The days are those of the record's branch, else its day list, else the first of its day
    texts that gives days in any form, else the source's fallback; sources that keep their printed days get that text.
    The parser is one expression applied with ``transform``, so it is built
    and compiled once for all sources.
    """
    def first(arr: Column) -> Column:
        return F.try_element_at(F.filter(arr, lambda x: x.isNotNull()), F.lit(1))

    texts = F.concat(F.array("_branch_days"), F.coalesce("_day_texts", F.array().cast("array<string>")))
    # Columns of their own, so that each text is parsed once.
    rows = rows.withColumn("_found", F.transform(texts, text_days))
    rows = rows.withColumn("_days", F.coalesce(F.get("_found", F.lit(0)), token_days(F.col("_day_list")), first(F.col("_found"))))
    each = (F.when(~F.col("_explode_days"), F.array(F.col("_days_raw")))
            .when(F.size("_days") > 0, F.transform("_days", lambda d: F.coalesce(d, F.col("_no_days"))))
            .otherwise(F.array(F.col("_no_days"))))
    return rows.withColumn("valid_days", F.explode(each)) \
        .drop("_found", "_days", "_branch_days", "_day_list", "_day_texts", "_explode_days", "_no_days", "_days_raw")


def terms_of(df: DataFrame, spec: SourceSpec) -> list[Column]:
    """Cap, expiry, card texts, terms and links of a source's records."""
    cap_text = _text(spec.cap_texts)
    field_col = F.col(spec.cap_field) if spec.cap_field else None
    if spec.cap_mode == "field":
        value = fields.amount_value(trim_blanks(F.col("discount_cap")))
        cap, unlimited = F.when(value > 0, value), F.when(value > 0, F.lit(False))
    elif spec.cap_mode == "pass":
        cap, unlimited = fields.amount_value(trim_blanks(F.col("discount_cap"))), F.col("cap_unlimited")
    elif spec.cap_mode == "number":
        cap, unlimited = fields.cap_number(field_col, cap_text)
    else:
        cap, unlimited = fields.cap_currency(field_col, cap_text)
    exp_text = F.col(spec.expiry_text) if spec.expiry_text else None
    if spec.expiry == "loose":
        expiry = fields.loose_expiry_expr(exp_text)
    elif spec.expiry == "month_end":
        expiry = fields.month_end_expr(exp_text)
    else:
        expiry = fields.expiry_expr(F.col(spec.expiry_field) if spec.expiry_field else None, exp_text)
    card_texts = tuple(c for c in spec.card_texts if c in df.columns)

    def opt(c: str) -> Column:
        return F.col(c) if c in df.columns else F.lit(None).cast("string")

    return [cap.cast("int").alias("discount_cap"), unlimited.cast("boolean").alias("discount_cap_is_unlimited"),
            expiry.alias("expiration_date"), _text(card_texts).alias("_card_text"),
            (F.col("card_type") if "card_type" in card_texts else F.lit(None).cast("string")).alias("_card_code"),
            _text(tuple(c for c in spec.terms if c in df.columns)).alias("conditions"),
            opt("url").alias("source_url"), opt("image_url").alias("image_url")]


def source_records(feed: DataFrame, spec: SourceSpec, merge: bool = True) -> DataFrame:
    """One source's records in the common layout: one row per (record, place token), with day
    texts, discount, cap, expiry, card texts and identity parts.  Projections only, except that
    a source's listings per card are merged into one offer (not with ``merge=False``)."""
    df = feed if spec.source is None else feed.filter(F.col("source") == spec.source)
    if spec.record_kind is not None:
        df = df.filter(F.col("record_kind") == spec.record_kind)
    if spec.title_line is not None:
        lines = F.split(F.col("description"), "\n")
        df = df.withColumn("title", F.coalesce(F.try_element_at(lines, F.lit(spec.title_line)), F.col("title")))
        df = df.withColumn("day_line", F.try_element_at(lines, F.lit(spec.day_line)))
    if spec.merge_variants:
        df = _merge_variants(df) if merge else df.withColumn("merged_text", F.concat_ws(" ", "conditions", "description"))
    if "card_types" in df.columns:
        df = df.withColumn("card_list", F.array_join(F.col("card_types"), ", "))

    # Days are parsed once for all sources after the union (see ``with_days``); each source
    # only names its day list and its day texts in priority order.
    names = [c for c in spec.day_texts if c in df.columns]
    texts = [F.col(c) for c in names]
    day_text = F.coalesce(*[F.when(trim_blanks(t) != "", t) for t in texts]) if texts else F.lit(None)
    df = df.withColumn("day_text", day_text)
    day_list = F.col(spec.day_list) if spec.day_list else F.lit(None).cast("array<string>")
    day_texts = F.array(*[t.cast("string") for t in texts]) if texts else F.lit(None).cast("array<string>")
    days_raw = F.lit(None) if spec.explode_days else F.col(spec.day_texts[0])

    # Places: one row per branch or printed place; a record that prints none has one row with a NULL token.
    named = F.transform(_place_tokens(spec), lambda t: F.struct(t.alias("location"), F.lit(None).cast("string").alias("days")))
    if spec.branches:
        own = F.transform(F.filter(spec.branches, lambda b: b["location"].isNotNull()),
                          lambda b: F.struct(b["location"].alias("location"), b["days"].alias("days")))
        named = F.when(F.size(own) > 0, own).otherwise(named)
    df = df.withColumn("_place", F.explode_outer(named)).withColumn("place_token", F.col("_place.location"))
    fallback = F.col(spec.place_fallback) if spec.place_fallback else F.lit(None)
    address = F.col("address") if "address" in df.columns and spec.place_text != "address" else F.lit(None)
    df = df.withColumn("address", address.cast("string"))

    number = F.col(spec.discount_number) if spec.discount_number else None
    text = F.col(spec.discount_text) if spec.discount_text else None
    desc = F.col(spec.discount_extra) if spec.discount_extra else None
    discount = fields.discount_expr(number, text, desc)
    if spec.discount_extra:
        discount = F.coalesce(discount, fields.first_int(F.col(spec.discount_extra), r"([0-9]+)\s*%", 1))
    placeholders = {"location_id": _LOCATION_PART, "card_type_id": _CARD_PART, "valid_days": _DAYS_PART}
    parts = [F.lit(placeholders[c]) if c in placeholders else F.col(c).cast("string") for c in spec.id_fields]

    return df.select(
        "source", "dt", "run_id", "record_pos", "record_id", "title", "day_text", "place_token", "address",
        fallback.cast("string").alias("_place_fallback"), F.col("_place.days").alias("_branch_days"), day_list.alias("_day_list"), day_texts.alias("_day_texts"), F.lit(spec.explode_days).alias("_explode_days"),
        F.lit(spec.no_days).cast("string").alias("_no_days"), days_raw.cast("string").alias("_days_raw"),
        discount.alias("discount_pct"), *terms_of(df, spec),
        F.lit(spec.allow_zero).alias("_allow_zero"), F.lit(spec.any_discount).alias("_any_discount"), F.array(*parts).alias("_id_parts"))


def resolve_places(rows: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``location_id``: every branch for chain titles, else the exact folded place of the
    token, else the longest place name inside it, else the default place.  A record without a
    token is placed by its source's fallback text.

    Tokens and titles are matched on their distinct values and joined back.
    """
    rows = rows.withColumn("_printed", F.coalesce("place_token", "_place_fallback"))
    distinct = rows.select("_printed").filter(F.col("_printed").isNotNull()).distinct()
    exact = match_place_exact(distinct, places, "_printed").withColumnRenamed("location_id", "_exact")
    longest = match_place_longest(distinct, places, "_printed").withColumnRenamed("location_id", "_longest")
    rows = rows.join(exact.join(longest, "_printed", "full_outer"), "_printed", "left")
    chains = titles.flag_chains(rows.select("title").distinct(), vocab).filter("is_chain") \
        .select("title", F.lit(True).alias("_chain"))
    rows = rows.join(chains, "title", "left")
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), F.lit(EVERY_BRANCH))
                           .otherwise(F.coalesce("_exact", "_longest", F.lit(DEFAULT_PLACE))))
    return rows.withColumn("address", F.coalesce("address", F.when(F.col("location_id") == DEFAULT_PLACE,
                                                                   F.col("place_token")))) \
        .drop("_exact", "_longest", "_chain", "_printed", "_place_fallback")


def normalize_sources(feed: DataFrame, places: DataFrame, cards: DataFrame, vocab: DataFrame,
                      specs: list[SourceSpec] = SOURCES) -> DataFrame:
    """Fact rows of every source's records, before overrides and day labels.

    The per-source layouts are projections unioned into one frame; blocklist,
    place resolution (on distinct place texts), the chain rule, card choice,
    validity filter, venue keys and offer ids then run once for all sources.
    """
    rows = None
    for spec in specs:
        part = source_records(feed, spec)
        rows = part if rows is None else rows.unionByName(part)
    # The common layout is read by several resolution passes: compute it once.
    rows = with_days(titles.filter_blocklist(rows, vocab)).checkpoint()
    rows = resolve_places(rows, places, vocab)
    rows = card_choice(rows, cards)
    rows = fields.filter_valid_offers(rows, allow_zero=F.col("_allow_zero"), any_discount=F.col("_any_discount"))
    parts = F.transform("_id_parts", lambda x: F.when(x == _LOCATION_PART, F.col("location_id"))
                        .when(x == _CARD_PART, F.col("card_type_id"))
                        .when(x == _DAYS_PART, F.col("valid_days")).otherwise(x))
    rows = rows.withColumn("offer_id", F.md5(F.concat_ws("", F.col("source"), parts)))
    rows = titles.venue_keys(rows).filter(F.col("normalized_name") != "")
    w = Window.partitionBy("offer_id").orderBy(*RECORD_ORDER, "valid_days", "location_id")
    rows = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return rows.select(
        "offer_id", "restaurant_id", F.col("source").alias("bank_id"), "card_type_id", "location_id",
        "valid_days", "discount_pct", "conditions", F.date_format("dt", "MMMM").alias("valid_month"),
        "source_url", "image_url", "address", "discount_cap", "discount_cap_is_unlimited", "expiration_date",
        fields.run_time(F.col("dt")).alias("scraped_at"), "dt", "run_id")


# Words of the cards that a source's card group stands for, best card first.
GROUP_CARDS = {"norte": {"combined": "legend black", "legend": "legend", "black": "black"},
               "cordillera": {"premium": "infinite signature black", "debit": "debito"},
               "litoral": {"premium": "infinite signature", "limitless": "limitless"}}


def source_facts(feed: DataFrame, places: DataFrame, cards: DataFrame, vocab: DataFrame) -> DataFrame:
    """Fact rows of one run of every source, before overrides and day labels.

    Each source's own function finds venues, places, days and discounts (see ``source_offers``).  Caps, expiry dates,
    cards and terms belong to the record that an offer was kept from and are joined by its id.
    """
    offers = details = None
    for spec in SOURCES:
        build_offers, _ = source_offers.SOURCES[spec.source]
        of_source = feed.filter(F.col("source") == spec.source)
        found = build_offers(of_source, places, vocab)
        printed = next((F.col(c) for c in ("branch", "place_token") if c in found.columns), F.lit(None))
        if spec.source in ("poniente", "austral"):
            printed = F.col("address")
        words = F.lit(None).cast("string")
        for group, names in GROUP_CARDS.get(spec.source, {}).items():
            words = F.when(F.col("card_group") == group, names).otherwise(words)
        found = found.select("record_id", "restaurant_id", "normalized_name", "location_id", "valid_days", "discount_pct", "offer_key",
                             printed.cast("string").alias("_printed"), words.alias("_group_cards"))
        own = (of_source.withColumn("merged_text", F.concat_ws(" ", "conditions", "description"))
               .withColumn("card_list", F.array_join("card_types", ", ")))
        own = own.select("record_id", "source", "dt", "run_id", "address", "location", *terms_of(own, spec))
        offers = found if offers is None else offers.unionByName(found)
        details = own if details is None else details.unionByName(own)
    rows = offers.filter("normalized_name <> ''").join(details, "record_id")
    rows = rows.withColumn("_card_text", F.concat_ws(" ", "_group_cards", "_card_text"))
    return card_choice(rows, cards).select(
        F.md5(F.concat("source", "offer_key")).alias("offer_id"), "restaurant_id", F.col("source").alias("bank_id"), "card_type_id",
        "location_id", "valid_days", "discount_pct", "conditions", F.date_format("dt", "MMMM").alias("valid_month"), "source_url",
        "image_url", F.coalesce("_printed", "address", F.when(F.col("location_id") == DEFAULT_PLACE, F.col("location"))).alias("address"),
        "discount_cap", "discount_cap_is_unlimited", "expiration_date", fields.run_time(F.col("dt")).alias("scraped_at"), "dt", "run_id")


def build_catalog(feed_of_run: DataFrame, history_feed: DataFrame, places: DataFrame, banks: DataFrame,
                  cards: DataFrame, vocab: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Venues, offer facts and integrity violations of one run.

    ``feed_of_run`` holds the run's records (one run per source); the venue
    dimension is built from ``history_feed`` (every record up to the run).
    Overrides run in ``seq`` order after all sources, then the final day labels.
    """
    venues = build_venues(history_feed, vocab).withColumn("instagram", F.lit(None).cast("string"))
    facts = source_facts(feed_of_run.checkpoint(), places, cards, vocab).checkpoint()
    known = venues.select("restaurant_id")
    facts = facts.join(known, "restaurant_id", "left_semi")
    with_venue = overrides.with_venue_columns(facts, venues)
    rule_list = overrides.load_rules(rules)
    patched, venues = overrides.apply_override_rules(with_venue, venues, rule_list, as_of=F.col("dt"),
                                                     run_ts=fields.run_time(F.col("dt")))
    final = patched.withColumn("valid_days", parse_day_label(F.col("valid_days"))["label"])
    final = final.select(*FACT_COLUMNS, "dt", "run_id")
    violations = quality.integrity_violations(final, banks, places, cards)
    return venues, final, violations


def daily_catalog_build(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Build the catalog of the runs of ``day`` (the latest by default) and write venues, facts (by bank), the snapshot
    of the day and the per-source QA checks; return the facts.

    The facts are written only when no offer id repeats (the constraint check
    that replaces a database key).
    """
    from promocat.sources.feeds import load_run
    from promocat.sources.tables import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    feed = table(spark, root, "feed_records")
    day = day or str(feed.agg(F.max("dt")).first()[0])
    banks = table(spark, root, "banks")
    run_records, _ = load_run(feed, banks, day)
    history_feed = feed.filter(F.col("dt") <= F.lit(day).cast("date"))
    venues, facts, _ = build_catalog(run_records, history_feed, table(spark, root, "places"), banks,
                                              table(spark, root, "card_types"), table(spark, root, "vocab_terms"),
                                              table(spark, root, "override_rules"))
    out = work_dir(spark, "catalog")
    facts = facts.checkpoint()
    repeated = facts.groupBy("offer_id").count().filter("count > 1").limit(1).count()
    if repeated:
        raise ValueError("offer ids repeat; the catalog is not written")
    venues.write.mode("overwrite").parquet(f"{out}/dim_restaurants")
    facts.write.mode("overwrite").partitionBy("bank_id").parquet(f"{out}/fact_offers")
    # Checked against the stored facts, so the override steps are not computed again.
    violations = quality.integrity_violations(facts, banks, table(spark, root, "places"),
                                              table(spark, root, "card_types"))
    violations.write.mode("overwrite").parquet(f"{out}/integrity_violations")
    snap = facts.withColumn("run_id", F.col("run_id"))
    history.take_snapshot(snap, f"{out}/offers_snapshot", day)
    checks = quality.quality_checks(facts, ["bank_id", "dt", "run_id"], runs=quality.feed_run_stats(run_records))
    checks.write.mode("overwrite").json(f"{out}/qa")
    return spark.read.parquet(f"{out}/fact_offers")


__all__ = ["SourceSpec", "SOURCES", "normalize_sources", "build_catalog", "daily_catalog_build", "WEEKDAYS"]
