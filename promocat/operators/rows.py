"""Row generators: one row per place, per weekday, per branch."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promocat.functions.days import DAY_STEMS, WEEKDAYS, canonical_weekday, day_span, parse_day_label
from promocat.functions.text import fold, once


def explode_places(df: DataFrame, col: str, sep: str = "|") -> DataFrame:
    """One row per ``sep``-delimited piece of ``col`` with ``pos`` from 1.

    Pieces are kept as printed (an empty piece stays ``''``); a NULL text gives
    no row and an empty text one ``''`` row.
    """
    pieces = F.split(F.col(col), re.escape(sep), -1)
    return df.select("*", F.posexplode(pieces).alias("_pos", "place_token")) \
             .withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def mentioned_days(text: Column) -> Column:
    """Day names mentioned in the text, in week order; NULL when none is."""
    folded = F.lower(fold(text))
    arr = F.filter(F.array(*[F.when(folded.rlike(rf"\b{s}"), F.lit(d)) for s, d in zip(DAY_STEMS, WEEKDAYS)]),
                   lambda x: x.isNotNull())
    return F.when(F.size(arr) > 0, arr)


def token_days(tokens: Column) -> Column:
    """Canonical day names of a list of printed tokens, unknown tokens dropped; NULL if empty."""
    arr = F.array_distinct(F.filter(F.transform(tokens, canonical_weekday), lambda x: x.isNotNull()))
    return F.when(F.size(arr) > 0, arr)


DAY_NAME = r"(?:lunes|martes|miercoles|jueves|viernes|sabados?|domingos?)"


def text_days(text: Column) -> Column:
    """Days that a printed text stands for, in this order: its first sentence read as a day label
    (``L-V. 20% de dcto``, ``jueves 19:00``), then day ranges and day names anywhere in it; else NULL."""
    label = F.regexp_replace(F.substring_index(text, ".", 1), r"\s*[0-9]{1,2}:[0-9]{2}.*$", "")
    ranges = F.regexp_extract_all(F.lower(fold(text)), F.lit(rf"\b{DAY_NAME}\s+(?:a|al|hasta)\s+{DAY_NAME}\b"), F.lit(0))
    covered = F.flatten(F.transform(ranges, lambda r: day_span(
        canonical_weekday(F.substring_index(r, " ", 1)), canonical_weekday(F.substring_index(r, " ", -1)))))
    either = F.array_union(F.coalesce(covered, F.array().cast("array<string>")),
                           F.coalesce(mentioned_days(text), F.array().cast("array<string>")))
    found = F.array_intersect(F.array(*[F.lit(d) for d in WEEKDAYS]), either)
    return F.coalesce(parse_day_label(label)["days"], once(found, lambda days: F.when(F.size(days) > 0, days)))
