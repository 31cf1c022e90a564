"""Offer titles: cleaning, venue identity, blocklist, chain flag, category and cuisine.

A title such as ``Restaurante El Ñandú - 30% dcto`` becomes the venue name
``El Ñandú`` and the venue key ``md5('ELNANDU')``; that key is the whole
cross-source entity resolution.  Vocabulary rules are rows of
``vocab_terms`` (``vocab``, ``term``, ``label``, ``position``).  A vocabulary is
written by hand: its terms join the titles as one row of arrays, and each title is tested against them with
higher-order functions, so no row of the data is shuffled or self-joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promocat.functions.text import fold, once, replace_first

# The three title removals, applied in this order and once each.
PROMO_PREFIX = r"(?i:^Disfruta de tu beneficio en )"
DISCOUNT_SUFFIX = r"(?i:\s*-\s*Descuento[\s\S]*| - [0-9]+% dcto)"
VENUE_TYPE_WORDS = ["Restaurante", "Restaurant", "Pasteleria", "Heladeria"]
_WORDS = "|".join(VENUE_TYPE_WORDS)
VENUE_TYPE = rf"(?i:^(?:{_WORDS})\s+|\s+(?:{_WORDS})\z)"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


# Spanish weekday names (singular or plural, with or without accents) and month names.
DAY_WORDS = "lunes|martes|mi[ée]rcoles|jueves|viernes|s[áa]bados?|domingos?"
MONTH_WORDS = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre"
DAY_PREFIX = rf"(?iu)^(?:{DAY_WORDS})\s*[:\-]\s*"
DAY_OR_MONTH_TAIL = rf"(?iu)\s+[-|]\s+(?:{DAY_WORDS}|{MONTH_WORDS})\b.*\z"


def strip_day_affixes(title: Column) -> Column:
    """The title without a leading ``Lunes:`` style prefix and without a trailing
    `` - martes ...`` or `` | marzo ...`` tail."""
    return F.regexp_replace(F.regexp_replace(title, DAY_PREFIX, ""), DAY_OR_MONTH_TAIL, "")


def stripped_title(title: Column) -> Column:
    """The title after the three removals, without any fallback."""
    out = replace_first(title, PROMO_PREFIX)
    out = replace_first(out, DISCOUNT_SUFFIX)
    return replace_first(out, VENUE_TYPE)


def clean_name(title: Column) -> Column:
    """Venue name: the stripped title, or the raw title when nothing is left."""
    stripped = stripped_title(title)
    return F.when(stripped == "", title).otherwise(stripped)


def normalized_name(title: Column) -> Column:
    """Stripped title, accents removed, only ASCII letters and digits, upper case."""
    return F.upper(F.regexp_replace(fold(stripped_title(title)), "[^A-Za-z0-9]", ""))


def venue_id(norm: Column) -> Column:
    """Venue key: lower-case hex MD5 of the normalized name."""
    return F.md5(norm)


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; accented capitals stay as they are."""
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def chain_text(c: Column) -> Column:
    """Form used to compare titles with chain and category terms."""
    return F.upper(fold(c))


# Forms in which terms are compared with titles, and where ``with_terms`` keeps each term's.
FORMS = {F.lower: "lower", ascii_lower: "ascii_lower", chain_text: "chain_text"}


def clean_titles(df: DataFrame, col: str = "title") -> DataFrame:
    """Add ``name``: the cleaned venue name of ``col``."""
    return df.withColumn("name", clean_name(F.col(col)))


def venue_keys(df: DataFrame, col: str = "title") -> DataFrame:
    """Add ``normalized_name`` and ``restaurant_id`` computed from ``col``."""
    return (df.withColumn("normalized_name", normalized_name(F.col(col)))
              .withColumn("restaurant_id", venue_id(F.col("normalized_name"))))


def with_terms(df: DataFrame, vocab: DataFrame, *kinds: str) -> DataFrame:
    """``df`` with one array column ``_terms_<kind>`` per vocabulary, holding its
    (position, term, label) structs sorted by position, with each term in all ``FORMS``.

    The vocabularies are written by hand; they are joined as one row, so the rows of
    ``df`` stay where they are.
    """
    chosen = vocab.filter(F.col("vocab").isin(*kinds) & F.col("term").isNotNull())
    entry = F.struct(F.col("position").alias("position"), F.col("term").alias("term"),
                     F.col("label").alias("label"), *[form(F.col("term")).alias(name) for form, name in FORMS.items()])
    lists = chosen.agg(*[F.sort_array(F.collect_list(F.when(F.col("vocab") == k, entry))).alias(f"_terms_{k}")
                         for k in kinds])
    return df.crossJoin(lists)


def any_term(kind: str, text: Column, form: Callable[[Column], Column]) -> Column:
    """True when ``form(text)`` contains ``form(term)`` for some term of the vocabulary
    (needs ``with_terms``; ``form`` is one of ``FORMS``); never NULL."""
    return once(form(text), lambda own: F.exists(
        F.col(f"_terms_{kind}"), lambda t: F.coalesce(own.contains(t[FORMS[form]]), F.lit(False))))


def _drop_terms(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_terms_")])


def filter_blocklist(df: DataFrame, vocab: DataFrame, col: str = "title") -> DataFrame:
    """Drop rows whose ``col`` is NULL or contains a blocked term, ignoring case.

    Matching is a plain substring test, so ``Trial`` also blocks ``Industrial``.
    """
    kept = with_terms(df.filter(F.col(col).isNotNull()), vocab, "blocklist")
    return _drop_terms(kept.filter(~any_term("blocklist", F.col(col), F.lower)))


def blocked_titles(df: DataFrame, vocab: DataFrame, col: str = "title") -> DataFrame:
    """Rows whose non-NULL ``col`` contains a blocked term."""
    hits = with_terms(df.filter(F.col(col).isNotNull()), vocab, "blocklist")
    return _drop_terms(hits.filter(any_term("blocklist", F.col(col), F.lower)))


def join_back(df: DataFrame, per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``per_key`` (one row per ``keys``) to ``df``, NULL keys equal."""
    renamed = per_key
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_k{i}")
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def chain_flag(col: str = "title") -> Column:
    """The chain test (needs ``with_terms`` for ``chain`` and ``chain_exception``)."""
    return (any_term("chain", F.col(col), chain_text)
            & ~any_term("chain_exception", F.col(col), F.lower))


def flag_chains(titles: DataFrame, vocab: DataFrame, col: str = "title") -> DataFrame:
    """Add ``is_chain``: the folded title names a chain brand and no exception applies.

    ``titles`` should hold distinct values of ``col``.  Never NULL.
    """
    out = with_terms(titles, vocab, "chain", "chain_exception")
    return _drop_terms(out.withColumn("is_chain", chain_flag(col)))


# Category rules in priority order: (vocabulary, category it gives).
CATEGORY_RULES = [("forced_restaurant", "Restaurante"), ("online", "Online"), ("snack", "Antojo")]
DEFAULT_CATEGORY = "Restaurante"


def category_of(title: str = "title", category: str = "category") -> Column:
    """The venue category by ordered rules (needs ``with_terms`` for the rule vocabularies)."""
    chosen = F.col(category)
    for kind, label in reversed(CATEGORY_RULES):
        chosen = F.when(any_term(kind, F.col(title), chain_text), F.lit(label)).otherwise(chosen)
    return F.coalesce(chosen, F.lit(DEFAULT_CATEGORY))


def classify_category(pairs: DataFrame, vocab: DataFrame, title: str = "title",
                      category: str = "category") -> DataFrame:
    """Add ``venue_category`` by ordered rules; the first rule that matches wins.

    A forced-restaurant term gives ``Restaurante``, an online term ``Online``, a
    snack term ``Antojo``; otherwise the feed's own category (an empty string
    counts), else ``Restaurante``.
    """
    out = with_terms(pairs, vocab, *[k for k, _ in CATEGORY_RULES])
    return _drop_terms(out.withColumn("venue_category", category_of(title, category)))


def cuisine_of(title: str = "title", venue_category: str = "venue_category") -> Column:
    """Label of the first cuisine term (by position) found in a snack venue's title
    (needs ``with_terms`` for ``cuisine``); NULL for other venues."""
    hits = once(ascii_lower(F.col(title)), lambda own: F.filter(
        F.col("_terms_cuisine"), lambda t: F.coalesce(own.contains(t["ascii_lower"]), F.lit(False))))
    best = F.array_min(F.transform(hits, lambda t: F.struct(t["position"].alias("p"), t["label"].alias("l"))))
    return F.when(F.col(venue_category) == "Antojo", best["l"])


def classify_cuisine(pairs: DataFrame, vocab: DataFrame, title: str = "title",
                     venue_category: str = "venue_category") -> DataFrame:
    """Add ``cuisine_type`` for snack venues: label of the first cuisine term found.

    Terms are compared ignoring ASCII case only, so accents count
    (``Dominó`` and ``Domino`` are different terms).  Other venues get NULL.
    """
    out = with_terms(pairs, vocab, "cuisine")
    return _drop_terms(out.withColumn("cuisine_type", cuisine_of(title, venue_category)))


def union_titles(feed: DataFrame) -> DataFrame:
    """Distinct (title, category) pairs with a non-NULL title (NULL categories equal)."""
    return feed.filter(F.col("title").isNotNull()).select("title", "category").distinct()
