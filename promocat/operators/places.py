"""Place resolution against the gazetteer (``places``).

Texts are matched on their distinct values only and joined back by the
caller.  Place names are looked for in each text where it lies; texts are
looked for in place names by an equi-join on three-character grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promocat.functions.text import fold, fold_key, trim_blanks
from promocat.operators.titles import join_back

# Place ids that never come from a text match: the default place and "every branch".
DEFAULT_PLACE = "stgo"
EVERY_BRANCH = "all"
GRAM = 3


def gazetteer(places: DataFrame) -> DataFrame:
    """Matchable places with ``_name``: the commune trimmed, folded and lower-cased."""
    return (places.filter(~F.col("location_id").isin(DEFAULT_PLACE, EVERY_BRANCH))
            .select("location_id", "commune", fold_key(F.col("commune")).alias("_name")))


def _gram_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of ``texts`` x ``names`` where ``_name`` occurs in ``_text``, by gram equi-join."""
    probe = names.withColumn("_g", F.least(F.length("_name"), F.lit(GRAM))) \
                 .withColumn("_probe", F.substring("_name", 1, GRAM))
    grams = (texts.withColumn("_i", F.explode(F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1)))))
             .withColumn("_g", F.explode(F.array(*[F.lit(g) for g in range(1, GRAM + 1)])))
             .withColumn("_probe", F.expr("substring(_text, _i, _g)"))
             .filter(F.length("_probe") == F.col("_g"))
             .drop("_i"))
    pairs = grams.join(probe, ["_g", "_probe"]).drop("_g", "_probe")
    return pairs.filter(F.col("_text").contains(F.col("_name"))).dropDuplicates(
        [c for c in texts.columns] + ["location_id"])


def contained_pairs(texts: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Pairs where the non-empty ``_name`` is a substring of ``_text``.

    ``texts`` carries ``_text`` and has no row twice; ``names`` carries ``location_id``, ``commune`` and ``_name``.  The
    gazetteer is kept by hand, so it joins the texts as one row and each text is tested where it lies.  With
    ``how="left"`` texts without any match are kept once with NULL place columns.
    """
    entry = F.struct("location_id", "commune", "_name")
    listed = names.filter(F.length("_name") > 0).agg(F.collect_list(entry).alias("_names"))
    inside = F.filter("_names", lambda p: F.col("_text").contains(p["_name"]))
    rows = F.inline(inside) if how == "inner" else F.inline_outer(inside)
    return texts.crossJoin(F.broadcast(listed)).select(*texts.columns, rows).dropDuplicates([*texts.columns, "location_id"])


def _longest(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the longest ``_name``, then the smallest ``location_id``."""
    w = Window.partitionBy(*keys).orderBy(F.length("_name").desc_nulls_last(), F.col("location_id").asc_nulls_last())
    return pairs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def match_place_exact(texts: DataFrame, places: DataFrame, col: str) -> DataFrame:
    """Add ``location_id``: the place whose folded name equals the folded text.

    Several ids with one name give the smallest id; an empty text gives NULL.
    """
    names = (gazetteer(places).groupBy("_name").agg(F.min("location_id").alias("_id")))
    keyed = texts.withColumn("_text", fold_key(F.col(col)))
    joined = keyed.join(names, (keyed["_text"] == names["_name"]) & (keyed["_text"] != ""), "left")
    return joined.select(*texts.columns, F.col("_id").alias("location_id"))


def match_place_longest(texts: DataFrame, places: DataFrame, col: str, trim: bool = False) -> DataFrame:
    """Add ``location_id``: the longest gazetteer name contained in the text, then the smallest id.

    No word boundaries: ``talvera`` matches inside ``talverahue``.  NULL when none matches.
    """
    distinct = texts.select(col).distinct().withColumn("_text", fold_key(F.col(col), trim=trim))
    best = _longest(contained_pairs(distinct, gazetteer(places), "left"), [col])
    return join_back(texts, best.select(col, "location_id"), [col])


def match_place_either_way(texts: DataFrame, places: DataFrame, col: str) -> DataFrame:
    """Add ``location_id``: a place whose name contains the text or is contained in it.

    The text is trimmed, folded and lower-cased; an empty text matches every
    place.  The longest name wins, then the smallest id.
    """
    names = gazetteer(places)
    distinct = texts.select(col).distinct().withColumn("_text", fold_key(F.col(col)))
    forward = _gram_pairs(distinct, names.filter(F.length("_name") > 0))
    flipped = _gram_pairs(names.withColumnRenamed("_name", "_n").withColumnRenamed("location_id", "_lid")
                          .withColumnRenamed("commune", "_c").withColumn("_text", F.col("_n")),
                          distinct.filter(F.length("_text") > 0).withColumnRenamed("_text", "_name")
                          .withColumn("location_id", F.lit(None)).withColumn("commune", F.lit(None)))
    backward = flipped.select(col, F.col("_name").alias("_text"), F.col("_lid").alias("location_id"),
                              F.col("_c").alias("commune"), F.col("_n").alias("_name"))
    # An empty text is contained in every name, so it takes the overall longest name.
    overall = _longest(names.withColumn("_text", F.lit("")), ["_text"])
    empty = distinct.filter(F.col("_text") == "").join(overall, "_text")
    pairs = forward.unionByName(backward).unionByName(empty.select(forward.columns))
    return join_back(texts, _longest(pairs, [col]).select(col, "location_id"), [col])


def match_places_outer(texts: DataFrame, places: DataFrame, col: str, min_len: int = 5,
                       default: str = DEFAULT_PLACE) -> DataFrame:
    """One row per (text, matching place) for names of at least ``min_len`` characters;
    a text with no match gets one row with the default place."""
    names = gazetteer(places).filter(F.length("_name") >= min_len)
    distinct = texts.select(col).distinct().withColumn("_text", fold_key(F.col(col), trim=False))
    pairs = contained_pairs(distinct, names, "left")
    return pairs.select(col, F.coalesce(F.col("location_id"), F.lit(default)).alias("location_id"))


def match_places_inner(texts: DataFrame, places: DataFrame, col: str, min_len: int = 6) -> DataFrame:
    """One row per (text, matching place) for names of at least ``min_len`` characters;
    texts without a match drop.  ``matched_name`` is the commune as stored."""
    names = gazetteer(places).filter(F.length("_name") >= min_len)
    distinct = texts.select(col).distinct().withColumn("_text", fold_key(F.col(col), trim=False))
    pairs = contained_pairs(distinct, names, "inner")
    return pairs.select(col, "location_id", F.col("commune").alias("matched_name"))


def place_id_from_name(name: Column) -> Column:
    """Id for a new place: folded lower-case name without anything but ASCII letters and digits."""
    return F.regexp_replace(F.lower(fold(name)), "[^a-z0-9]", "")


def insert_missing_places(places: DataFrame, names: DataFrame, col: str = "commune") -> DataFrame:
    """Add places named in ``names[col]`` whose id is new; existing rows win.

    Repeated candidate ids keep the smallest name.  Nothing is written over the
    table being read: the result is a new frame for the caller to store.
    """
    cands = (names.select(trim_blanks(F.col(col)).alias("commune"))
             .filter(F.col("commune").isNotNull() & (F.col("commune") != "")).distinct()
             .withColumn("location_id", place_id_from_name(F.col("commune")))
             .groupBy("location_id").agg(F.min("commune").alias("commune"))
             .select("location_id", "commune", F.lit(None).cast("string").alias("region"),
                     F.lit("commune").alias("location_type")))
    new = cands.join(places.select("location_id"), "location_id", "left_anti")
    return places.select("location_id", "commune", "region", "location_type").unionByName(new)
