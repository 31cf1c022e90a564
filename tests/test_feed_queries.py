"""Feed-level queries against DuckDB versions of the same definitions."""

from __future__ import annotations

import pytest

from promocat.plans import feed_jobs

CASES = {
    "clean_titles": feed_jobs.clean_titles,
    "venue_keys": feed_jobs.venue_keys,
    "filter_blocklist": feed_jobs.filter_blocklist,
    "flag_chains": feed_jobs.flag_chains,
    "classify_category": feed_jobs.classify_category,
    "classify_cuisine": feed_jobs.classify_cuisine,
    "union_titles": feed_jobs.union_titles,
    "distinct_titles_by_category": feed_jobs.distinct_titles_by_category,
    "feed_coverage": feed_jobs.feed_coverage,
    "extract_discount": feed_jobs.extract_discount,
    "filter_valid_offers": feed_jobs.filter_valid_offers,
}


def test_null_vocabulary_terms_are_ignored(spark):
    from promocat.operators import titles

    # Made-up vocabulary rows; a NULL term is ignored by the matching.
    vocab = spark.createDataFrame([("blocklist", "trial", None, 1), ("blocklist", "prueba", None, 2),
                                   ("blocklist", None, None, 3)],
                                  "vocab string, term string, label string, position int")
    rows = spark.createDataFrame([("Industrial Bar",), ("Bar Prueba",), ("Café",), (None,)], "title string")
    kept = [r["title"] for r in titles.filter_blocklist(rows, vocab).collect()]
    assert kept == ["Café"]
