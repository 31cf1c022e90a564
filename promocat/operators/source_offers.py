"""Offer facts of each source: which places, weekdays and discount every feed record stands for.

The sources print the same offer in eleven ways, so each has a function of its own that takes feed records (each
``record_id`` once), the place table and the rule vocabularies.  All of them end in rows with ``dt``, ``run_id``,
``record_id``, ``title``, ``restaurant_id``, ``location_id``, ``valid_days``, ``discount_pct`` and columns of their own.

Places and vocabularies are hand-kept lists.  They travel with the records as one row of arrays, so a record is placed
where it lies, without a shuffle on place texts or titles, some of which are very frequent.  The only shuffle is the
one that keeps one of several listings of an offer within its run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promocat.functions.days import EVERY_DAY, UNKNOWN_DAYS, WEEKDAYS, canonical_weekday, first_phrase, named_days
from promocat.functions.text import first_int, fold, fold_key, once, trim_blanks
from promocat.operators import fields, titles
from promocat.operators.places import DEFAULT_PLACE, EVERY_BRANCH


def prepared(records: DataFrame, places: DataFrame, vocab: DataFrame, title: str = "title") -> DataFrame:
    """``records`` without blocked titles, with ``restaurant_id``, ``_chain`` and ``_places``.

    ``_places`` lists all places, those with the longest names first, then by id.
    """
    name = fold_key("commune")
    entry = F.struct((-F.length(name)).alias("order"), F.col("location_id").alias("id"), name.alias("name"),
                     F.lower(trim_blanks("commune")).alias("accented"),
                     spaced(name).alias("spaced"), letters(name).alias("letters"), F.col("location_type").alias("type"))
    kinds = ("blocklist", "chain", "chain_exception")
    found = titles.with_terms(records.filter(F.col(title).isNotNull()), vocab, *kinds)
    found = found.filter(~titles.any_term("blocklist", F.col(title), F.lower)).withColumn("_chain", titles.chain_flag(title))
    listed = places.agg(F.sort_array(F.collect_list(entry)).alias("_places"))
    return titles.venue_keys(found.drop(*[f"_terms_{k}" for k in kinds]), title).crossJoin(listed)


def key(text: Column | str) -> Column:
    """Accent-free lower-case text; a missing one is empty."""
    return F.coalesce(fold_key(text, trim=False), F.lit(""))


def matching(text: Column, fits: Callable[[Column, Column], Column]) -> Column:
    """Ids of the places that ``fits(text, place)``, longest name first."""
    return once(text, lambda t: F.transform(F.filter("_places", lambda p: fits(t, p)), lambda p: p["id"]))


def named_in(text: Column, place: Column, least: int = 1, name: str = "name") -> Column:
    """Whether ``text`` has the name of ``place`` anywhere in it; the name has ``least`` characters."""
    return (F.length(place[name]) >= least) & text.contains(place[name])


def places_in(text: Column, name: str = "name") -> Column:
    """Ids of the places named anywhere in ``text``, longest name first."""
    return matching(text, lambda t, p: named_in(t, p, name=name))


def places_called(text: Column) -> Column:
    """Ids of the places whose whole name is ``text``, smallest first."""
    return matching(trim_blanks(text), lambda t, p: p["name"] == t)


def spaced(text: Column) -> Column:
    """``text`` with one blank around each word and nothing else between them."""
    return F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def letters(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}]", "")


def placed(*choices: Column, default: str | None = DEFAULT_PLACE) -> Column:
    """The first id that any of the lists gives, else the default place."""
    return F.coalesce(*[F.get(c, F.lit(0)) for c in choices], F.lit(default))


def days_or(fallback: Column, *choices: Column) -> Column:
    """The first list of days that is not NULL, else the fallback alone."""
    return F.coalesce(*choices, F.array(fallback))


def positive(records: DataFrame, discount: Column) -> DataFrame:
    """``records`` with ``discount_pct``, without those that have none."""
    return records.withColumn("discount_pct", discount).filter("discount_pct <> 0")


def offer_key(alike: list[str]) -> Column:
    return F.md5(F.to_json(F.struct(*alike)))


def one_listing(offers: DataFrame, alike: list[str], newest: bool = False) -> DataFrame:
    """Of the rows of a run that agree in ``alike``, the first listed (or the newest scraped); ``offer_key`` hashes those fields."""
    order = [F.desc("scraped_at"), F.desc("record_id")] if newest else ["record_pos", "record_id"]
    rank = F.row_number().over(Window.partitionBy("dt", "run_id", *alike).orderBy(*order))
    return offers.withColumn("_rank", rank).filter("_rank = 1").withColumn("offer_key", offer_key(alike)).drop("_rank", "_places", "_chain")


def poniente(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Several addresses in one text, the place after each one's last comma; days in a free description."""
    rows = prepared(records, places, vocab).filter(F.length(trim_blanks("title")) >= 3)
    rows = positive(rows, fields.discount_expr(F.col("discount_number"), F.col("discount_text"), F.col("description")))
    text = key("description")
    days = days_or(F.lit(EVERY_DAY), first_phrase(
        text, ["todos los días", "lunes a domingo", "lunes a viernes", "lunes a sábado", "lunes a jueves", "martes a sábado",
               "domingo a miércoles"]), named_days(text, short=True))
    rows = (rows.withColumn("valid_days", F.explode(days))
            .withColumn("address", F.explode(F.transform(F.split("location", r" \| "), trim_blanks))))
    place = key("address")
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), EVERY_BRANCH).otherwise(
        placed(places_called(F.substring_index(place, ",", -1)), places_in(place))))
    return one_listing(rows, ["title", "discount_text", "description", "address", "valid_days"])


def oriente(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Places listed by name; a title that no listed place fits in its run is placed by its description."""
    rows = positive(prepared(records, places, vocab), fields.discount_expr(F.col("discount_number"), F.col("discount_text")))
    listed = F.flatten(F.transform(F.split(key("location"), ","), places_called))
    rows = rows.withColumn("_listed", F.array_distinct(listed))
    found = rows.filter(F.size("_listed") > 0).select("dt", "run_id", "title", F.lit(True).alias("_found")).distinct()
    inside = places_in(F.coalesce(F.lower("description"), F.lit("")), "accented")
    fallback = F.coalesce(F.get(inside, F.lit(0)), F.when(F.col("_chain"), EVERY_BRANCH), F.lit(DEFAULT_PLACE))
    second = F.when(F.col("_found").isNull(), F.array(fallback))
    rows = rows.join(found, ["dt", "run_id", "title"], "left")
    rows = rows.withColumn("location_id", F.explode(F.when(F.size("_listed") > 0, F.col("_listed")).otherwise(second)))
    rows = rows.withColumn("valid_days", F.col("recurrence")).drop("_listed", "_found")
    return one_listing(rows, ["title", "discount_text", "card_type", "location_id", "valid_days"])


def section_branches(text: Column) -> Column:
    """Branches that a page text lists between ``Locales:`` and ``Condiciones:``, one to a line or sentence."""
    names = F.split(F.regexp_extract(text, r"(?is)Locales:(.*?)Condiciones:", 1), r"[\n\r.]+")
    return F.filter(F.transform(names, trim_blanks), lambda n: n != "")


def central(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per branch: listed branches and addresses joined by ``y``, else a section of the page text, else one place."""
    rows = positive(prepared(records, places, vocab), first_int("discount_number"))
    address, text = F.coalesce("address", F.lit("")), F.coalesce("raw_text", F.lit(""))
    branch = lambda name, own, days: F.struct(name.alias("name"), F.lit(own).alias("own"), days.cast("string").alias("days"))
    empty = F.array().cast("array<struct<name:string,own:boolean,days:string>>")

    listed = F.transform("location_details", lambda b: branch(F.coalesce(b["location"], F.lit("")), True, b["days"]))
    listed = F.when(~key(F.get("location_details", F.lit(0))["location"]).contains("excluye"), listed)
    around = F.transform(F.split(address, "(?i) y ", 2), lambda n: branch(trim_blanks(n), True, F.lit(None)))
    joined = F.when(address.rlike("(?i) y | / "), around)
    section = F.transform(section_branches(text), lambda n: branch(n, True, F.lit(None)))
    known = F.concat(F.coalesce(listed, empty), F.coalesce(joined, empty))
    single = F.array(branch(F.coalesce("location", F.lit("")), False, F.lit(None)))
    chosen = F.when(F.size(known) > 0, known).when(F.size(section) > 0, section).otherwise(single)
    rows = rows.withColumn("_branch", F.explode(chosen)).withColumn("branch", F.col("_branch.name"))

    printed = key("_branch.days")
    own_days = F.when(named_days(printed).isNotNull() | printed.contains("dia") | printed.contains("fin de semana"),
                      F.array("_branch.days"))
    codes = F.array_distinct(F.filter(F.transform("active_days", canonical_weekday), lambda d: d.isNotNull()))
    rows = rows.withColumn("valid_days", F.explode(days_or(F.lit(EVERY_DAY), own_days, F.when(F.size(codes) > 0, codes))))

    real = F.filter("_places", lambda p: ~p["id"].isin(DEFAULT_PLACE, EVERY_BRANCH))
    rows = rows.withColumn("_places", real)
    either = matching(trim_blanks(key("branch")), lambda t, p: t.contains(p["name"]) | p["name"].contains(t))
    about = F.concat_ws(" ", key("address"), key("steps"), key("title"))
    rows = rows.withColumn("location_id", placed(F.when(F.col("_branch.own"), either), F.when(F.col("_chain"), F.array(F.lit(EVERY_BRANCH))),
                                                 places_in(about))).drop("_branch")
    # A missing field counts as an empty one, so both are the same listing.
    rows = (rows.withColumn("_address", address).withColumn("_cards", F.coalesce("card_types", F.array().cast("array<string>"))))
    return one_listing(rows, ["title", "discount_number", "_cards", "_address", "branch", "valid_days"]).drop("_address", "_cards")


def cordillera(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every place that the location or the letters of the page address name; ranked card groups; the newest listing."""
    terms = key("conditions")
    discount = F.coalesce(first_int("discount_text"), first_int(terms, r"([0-9]+)\s*% (?:de )?dcto", 1), F.lit(0))
    rows = prepared(records, places, vocab).withColumn("discount_pct", discount)
    rows = rows.filter((F.col("discount_pct") != 0) | terms.contains("dcto"))
    in_url = matching(letters(key("url")), lambda t, p: (F.length(p["name"]) > 4) & t.contains(p["letters"]))
    found = F.array_distinct(F.concat(places_in(key("location")), in_url, F.when(F.col("_chain"), F.array(F.lit(EVERY_BRANCH))).otherwise(F.array().cast("array<string>"))))
    recurrence = key("recurrence")
    parts = F.transform(F.split("recurrence", "(?i),| y "), lambda p: F.coalesce(canonical_weekday(p), trim_blanks(p)))
    days = F.when(trim_blanks(recurrence) == "", F.array(*map(F.lit, WEEKDAYS)))
    rows = (rows.withColumn("location_id", F.explode(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(DEFAULT_PLACE)))))
            .withColumn("valid_days", F.explode(F.coalesce(days, first_phrase(recurrence, ["todos los días", "lunes a viernes"]), parts))))
    cards = F.concat_ws(" ", key("card_type"), terms)
    rows = rows.withColumn("card_group", F.when(cards.rlike("signature|infinite|black"), "premium")
                           .when(cards.contains("debito"), "debit").otherwise("credit"))
    return one_listing(rows, ["title", "discount_pct", "location_id", "valid_days", "card_group"], newest=True)


def norte(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Listings that differ only by card become one offer; the cards that all of them name are ranked.

    ``record_id`` is that of the first listing.
    """
    rows = prepared(records, places, vocab).withColumn("discount_pct", first_int("discount_text"))
    rows = rows.withColumn("_places", F.filter("_places", lambda p: p["type"] == "commune"))
    place = F.when(trim_blanks(key("commune")) != "", key("commune")).otherwise(key("location"))
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), EVERY_BRANCH).otherwise(placed(places_in(place))))
    recurrence = key("recurrence")
    phrases = first_phrase(recurrence, ["todos los días", "lunes a viernes", "lunes a sábado", "domingo a miércoles"])
    rows = rows.withColumn("valid_days", F.explode(days_or(
        F.lit(EVERY_DAY), phrases, named_days(recurrence, short=True), named_days(key("description"), short=True))))
    both = F.when(F.col("conditions").isNotNull() & F.col("description").isNotNull(), F.concat_ws(" ", key("conditions"), key("description")))
    names = lambda card: F.coalesce(F.bool_or(F.col("_cards").contains(card)), F.lit(False))
    alike = ["title", "location", "location_id", "valid_days", "discount_pct"]
    offers = rows.withColumn("_cards", both).groupBy("dt", "run_id", *alike).agg(
        F.countDistinct("record_id").alias("records"), F.min_by("record_id", F.struct("record_pos", "record_id")).alias("record_id"),
        F.first("restaurant_id").alias("restaurant_id"), F.first("normalized_name").alias("normalized_name"), names("tarjetas legend").alias("_legend"), names("tarjetas black").alias("_black"))
    group = (F.when(F.col("_legend") & F.col("_black"), "combined").when(F.col("_legend"), "legend")
             .when(F.col("_black"), "black").otherwise("general"))
    return offers.withColumn("card_group", group).withColumn("offer_key", offer_key(alike)).drop("_legend", "_black")


def litoral(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Title and days are lines of a text block; every place that it names; the newest listing."""
    lines = F.split("description", "\n")
    rows = records.withColumn("title", F.get(lines, F.lit(2))).withColumn("_days", F.get(lines, F.lit(3)))
    rows = positive(prepared(rows.filter(trim_blanks("title") != ""), places, vocab), first_int("discount_text"))
    text, printed = key("description"), key("_days")
    named = F.array_union(places_in(key("location")), matching(text, lambda t, p: named_in(t, p, least=6)))
    phrases = first_phrase(printed, ["todos los días", "lunes a domingo", "lunes a viernes", "lunes a sábado", "domingo a miércoles",
                                     "domingo a jueves", "miércoles a sábado"])
    days = days_or(F.lit(None).cast("string"), phrases, named_days(printed, short=True), named_days(text))
    group = F.when(text.rlike("signature|infinite"), "premium").when(text.contains("limitless"), "limitless").otherwise("credit")
    rows = (rows.withColumn("card_group", group).withColumn("valid_days", F.explode(days))
            .withColumn("location_id", F.explode(named)).drop("_days"))
    return one_listing(rows, ["title", "discount_pct", "location_id", "valid_days", "card_group"], newest=True)


def andino(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Days from a list, the place after the last dash, and a usual discount by card where none is printed."""
    terms = key("conditions")
    rows = prepared(records, places, vocab).withColumn("card_group", F.when(terms.contains("infinite"), "infinite")
                                                       .when(terms.rlike("signature|platinum"), "visa").otherwise("general"))
    usual = F.when(F.col("card_group") == "infinite", 50).when(F.col("card_group") == "visa", 40)
    rows = positive(rows, F.coalesce(first_int("discount_text"), first_int("recurrence", r"([0-9]+)\s*%", 1), usual))
    place = key("location")
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), EVERY_BRANCH).otherwise(
        placed(places_called(F.substring_index(place, "-", -1)), places_in(place))))
    listed = F.transform("active_days", lambda d: F.coalesce(canonical_weekday(d), d))
    recurrence = key("recurrence")
    days = days_or(F.lit(EVERY_DAY), F.when(F.size(listed) > 0, listed),
                   first_phrase(recurrence, ["todos los días", "lunes a viernes"]), named_days(recurrence))
    return one_listing(rows.withColumn("valid_days", F.explode(days)), ["title", "discount_text", "conditions", "location", "valid_days"])


def pacifico(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per place of a list; days count only if the validity is nothing but days."""
    rows = positive(prepared(records, places, vocab), first_int("discount_text"))
    rows = rows.withColumn("place_token", F.explode(F.array_distinct(F.split("location", r"\|", -1))))
    place, validity, cap = key("place_token"), trim_blanks(key("validity")), trim_blanks("discount_cap")
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), EVERY_BRANCH).when(place.contains("metropolitana"), DEFAULT_PLACE)
                           .otherwise(placed(places_in(place))))
    names = F.create_map(*[x for d in WEEKDAYS for x in (F.lower(fold(F.lit(d))), F.lit(d))])
    days = days_or(F.coalesce(F.try_element_at(names, validity), F.lit(EVERY_DAY)),
                   F.when(validity == "todos los dias", F.array(*map(F.lit, WEEKDAYS))))
    rows = (rows.withColumn("valid_days", F.explode(days))
            .withColumn("discount_cap", F.when(cap.rlike(r"^[0-9]+\z"), cap.try_cast("int"))))
    return one_listing(rows, ["title", "discount_text", "place_token", "valid_days"])


def austral(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per dash-separated place, whose accents count; days from two texts; expiry at a month's end."""
    rows = positive(prepared(records, places, vocab), first_int("discount_text"))
    rows = rows.withColumn("address", F.explode(F.transform(F.split("location", " - "), trim_blanks)))
    rows = rows.withColumn("location_id", F.when(F.col("_chain"), EVERY_BRANCH).otherwise(
        placed(places_in(F.lower("address"), "accented"))))
    recurrence = key("recurrence")
    phrases = first_phrase(recurrence, ["todos los días", "lunes a viernes", "lunes a jueves", "jueves y viernes", "lunes y miércoles"])
    days = days_or(F.lit(None).cast("string"), phrases, named_days(F.concat_ws(" ", recurrence, key("conditions"))))
    rows = fields.extract_cap(rows.withColumn("valid_days", F.explode(days)), mode="currency")
    return one_listing(fields.extract_expiry_month_end(rows), ["title", "discount_text", "address", "valid_days"])


def valle(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Days and places from the terms, where names stand as whole words, before the shorter fields."""
    rows = positive(prepared(records, places, vocab), first_int("discount_text"))
    whole = lambda text: matching(spaced(text), lambda t, p: named_in(t, p, least=3, name="spaced"))
    terms, recurrence = key("conditions"), key("recurrence")
    rows = rows.withColumn("location_id", placed(whole(terms), whole(key("location"))))
    days = days_or(F.lit(UNKNOWN_DAYS), first_phrase(terms, ["lunes a sábado", "lunes, martes y miércoles"]), named_days(terms),
                   first_phrase(recurrence, ["todos los días", "lunes a sábado"]), named_days(recurrence))
    rows = fields.extract_cap(rows.withColumn("valid_days", F.explode(days)), mode="number")
    return one_listing(rows, ["title", "discount_text", "location", "valid_days"])


def sur(records: DataFrame, places: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per commune in parentheses; days from a list, whose only element may be a phrase, else from a text."""
    rows = positive(prepared(records, places, vocab), first_int("discount_text"))
    place = key("location")
    everywhere = F.col("_chain") | place.contains("todo chile") | place.contains("todas las sucursales")
    inside = F.regexp_extract(place, r"\(([^)]*)\)", 1)
    named = F.array_distinct(F.transform(F.split(inside, "/"), lambda t: placed(places_called(t))))
    rows = rows.withColumn("location_id", F.explode(F.when(everywhere, F.array(F.lit(EVERY_BRANCH))).otherwise(named)))
    one = F.when(F.size("active_days") == 1, key(F.get("active_days", F.lit(0))))
    phrases = first_phrase(one, ["todos los días", "lunes a domingo", "lunes a viernes", "lunes a jueves", "miércoles a domingo",
                                 "jueves a domingo", "viernes a domingo"])
    listed = F.transform("active_days", lambda d: F.coalesce(canonical_weekday(d), d))
    recurrence = key("recurrence")
    days = days_or(F.lit(EVERY_DAY), phrases, F.when(F.size(listed) > 0, listed),
                   first_phrase(recurrence, ["todos los días", "lunes a viernes", "lunes a jueves"]), named_days(recurrence))
    return one_listing(rows.withColumn("valid_days", F.explode(days)), ["title", "discount_text", "location_id", "valid_days"])


# What each source prints: its columns of the feed, and the function that reads them.
SOURCES = {
    "andino": (andino, ["title", "discount_text", "conditions", "recurrence", "location", "active_days"]),
    "pacifico": (pacifico, ["title", "discount_text", "location", "validity", "discount_cap"]),
    "cordillera": (cordillera, ["title", "discount_text", "conditions", "recurrence", "location", "url", "card_type", "scraped_at"]),
    "litoral": (litoral, ["description", "discount_text", "location", "scraped_at"]),
    "austral": (austral, ["title", "discount_text", "conditions", "recurrence", "location", "discount_cap"]),
    "central": (central, ["title", "discount_number", "card_types", "address", "location", "location_details", "raw_text", "active_days", "steps"]),
    "valle": (valle, ["title", "discount_text", "conditions", "recurrence", "location", "discount_cap"]),
    "norte": (norte, ["title", "discount_text", "conditions", "recurrence", "location", "commune", "description"]),
    "sur": (sur, ["title", "discount_text", "location", "active_days", "recurrence"]),
    "oriente": (oriente, ["title", "discount_number", "discount_text", "location", "description", "card_type", "recurrence"]),
    "poniente": (poniente, ["title", "discount_number", "discount_text", "location", "description"]),
}
