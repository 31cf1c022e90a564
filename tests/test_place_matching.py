"""Place matching by grams gives the matches of a plain substring search."""

from __future__ import annotations

from promocat.operators.places import match_place_longest, match_places_inner

# Made-up places and texts.
PLACES = [("stgo", "Santiago"), ("ta", "Ta"), ("talvera", "Talvera"), ("hue", "Talverahue"), ("b", "Talvera"), ("n", "Ñuñoa")]
TEXTS = ["cerca de TALVERAHUE norte", "talvera", "ta", "nada", "", None, "Nunoa y talvera", "x" * 3_000 + " talvera"]


def test_matches_equal_a_substring_search(spark):
    places = spark.createDataFrame([(i, c, None, "commune") for i, c in PLACES],
                                   "location_id string, commune string, region string, location_type string")
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    fold = lambda t: t.lower().replace("ñ", "n")
    names = [(fold(c), i) for i, c in PLACES if i != "stgo"]
    held = {t: [(-len(n), i) for n, i in names if t is not None and n in fold(t)] for t in TEXTS}
    got = {r["t"]: r["location_id"] for r in match_place_longest(texts, places, "t").collect()}
    assert got == {t: min(found)[1] if found else None for t, found in held.items()}
    got = {(r["t"], r["location_id"]) for r in match_places_inner(texts, places, "t", 7).collect()}
    assert got == {(t, i) for t, found in held.items() for size, i in found if size <= -7}
