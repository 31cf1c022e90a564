"""Field extraction, record selection and place matching against DuckDB definitions."""

from __future__ import annotations

import pytest

from promocat.plans import feed_jobs as fj

UNORDERED = {
    "extract_cap_currency": fj.extract_cap_currency,
    "extract_cap_number": fj.extract_cap_number,
    "extract_expiry": fj.extract_expiry,
    "extract_expiry_loose": fj.extract_expiry_loose,
    "extract_expiry_month_end": fj.extract_expiry_month_end,
    "canonical_weekday": fj.canonical_weekday_job,
    "extract_place_token": fj.extract_place_token,
    "explode_places": fj.explode_places_job,
    "extract_sections": fj.extract_sections_job,
    "stamp_offers": fj.stamp_offers_job,
    "keep_first": fj.keep_first_job,
    "keep_latest": fj.keep_latest_job,
    "merge_offer_variants": fj.merge_offer_variants_job,
    "read_feed_tolerant": fj.read_feed_tolerant_job,
    "empty_feed_policy": fj.empty_feed_policy,
    "load_run": fj.load_run,
    "insert_missing_places": fj.insert_missing_places_job,
    "match_place_exact": fj.match_place_exact,
    "match_place_longest": fj.match_place_longest,
    "match_place_either_way": fj.match_place_either_way,
    "match_places_outer": fj.match_places_outer,
    "match_places_inner": fj.match_places_inner,
    "build_venues": fj.build_venues_job,
}
ORDERED = {
    "sample_constrained_offers": fj.sample_constrained_offers,
}


# Made-up titles with day prefixes, day or month tails, accents, case and NULL.
REPAIR_CASES = ["Lunes: Pizza Mía", "MIÉRCOLES - Sushi Ya", "Pizza Mía - martes y jueves", "Café | Marzo 2026",
                "Sábados: Churros - domingo", "Lunestar - Centro", "Pizza-martes", "El Ñandú", "", None,
                "viernes:  Bar  |  diciembre"]


def test_strip_day_affixes_matches_python_regex(spark):
    import re

    from pyspark.sql import functions as F

    from promocat.operators import titles

    df = spark.createDataFrame([(t,) for t in REPAIR_CASES], "title string")
    got = {r["title"]: r["repaired"] for r in
           df.select("title", titles.strip_day_affixes(F.col("title")).alias("repaired")).collect()}
    prefix = re.compile(titles.DAY_PREFIX.replace("(?iu)", "(?i)").replace(r"\z", r"\Z"))
    tail = re.compile(titles.DAY_OR_MONTH_TAIL.replace("(?iu)", "(?i)").replace(r"\z", r"\Z"))
    for t in REPAIR_CASES:
        expected = None if t is None else tail.sub("", prefix.sub("", t))
        assert got[t] == expected, t
