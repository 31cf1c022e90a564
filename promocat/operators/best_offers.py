"""What cardholders can use on a day: best discounts by place, a summary of each day, and the best sets of banks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promocat.functions.days import WEEKDAYS, day_span, first_phrase, named_days
from promocat.functions.text import fold_key, once
from promocat.operators.places import EVERY_BRANCH

DAY = r"(?:lunes|martes|miercoles|jueves|viernes|sabado|domingo)"
MOST_BANKS = 20  # the sets of banks double with each one


def label_days(label: Column) -> Column:
    """Weekdays that a day label names, alone or inside a range (which may pass Sunday); NULL if it names none."""
    names = F.create_map(*[x for d in WEEKDAYS for x in (fold_key(F.lit(d)), F.lit(d))])
    ranges = lambda k: F.flatten(F.transform(F.regexp_extract_all(k, F.lit(rf"{DAY} a {DAY}"), F.lit(0)), lambda r: day_span(
        F.try_element_at(names, F.substring_index(r, " ", 1)), F.try_element_at(names, F.substring_index(r, " ", -1)))))
    return once(fold_key(label), lambda k: F.coalesce(first_phrase(k, ["todos los días"]), F.array_union(ranges(k), named_days(k))))


def usable(offers: DataFrame) -> DataFrame:
    """``offers`` with a discount from 1 to 100, one row per ``weekday`` on which they are valid."""
    return offers.filter(F.col("discount_pct").between(1, 100)).withColumn("weekday", F.explode(label_days(F.col("valid_days"))))


def best_by_day(offers: DataFrame, places: DataFrame) -> DataFrame:
    """For every bank, place and weekday, how many ``offers`` are usable there, and the best of them.

    Offers of every branch are ranked once per bank and day; only that result is handed on to each place.
    """
    best = F.min(F.struct((-F.col("discount_pct")).alias("order"), "offer_id", "restaurant_id", "discount_pct")).alias("best")
    found = usable(offers).groupBy("bank_id", "location_id", "weekday").agg(F.count("*").alias("offers"), best)
    own = places.filter(F.col("location_id") != EVERY_BRANCH).select("location_id")
    listed = own.agg(F.collect_set("location_id").alias("_all"))
    inherited = (found.filter(F.col("location_id") == EVERY_BRANCH).crossJoin(listed)
                 .withColumn("location_id", F.explode("_all")).drop("_all"))
    merged = found.join(own, "location_id", "left_semi").select(*found.columns).unionByName(inherited)
    return merged.groupBy("bank_id", "location_id", "weekday").agg(F.sum("offers").alias("offers"), F.min("best").alias("best")).select(
        "bank_id", "location_id", "weekday", "offers", "best.offer_id", "best.restaurant_id", "best.discount_pct")


def daily_summary(snapshots: DataFrame, venues: DataFrame) -> DataFrame:
    """Venues usable at each bank on each snapshot date, with their best discount and how it changed in a week.

    The cap and the places are those of the best discount.  A week ago is the latest earlier snapshot on the same weekday.
    """
    today = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday("snapshot_date") + 1)
    valid = usable(snapshots).filter(F.col("weekday") == today)
    of_discount = valid.groupBy("snapshot_date", "bank_id", "restaurant_id", "discount_pct").agg(
        F.when(F.count("discount_cap") == F.count("*"), F.max("discount_cap")).alias("discount_cap"),
        F.array_sort(F.collect_set("location_id")).alias("location_ids"))
    best = of_discount.groupBy("snapshot_date", "bank_id", "restaurant_id").agg(
        F.max_by(F.struct("discount_pct", "discount_cap", "location_ids"), "discount_pct").alias("best"))
    named = best.join(venues.select("restaurant_id", "name", "category"), "restaurant_id")

    dates = snapshots.select("snapshot_date").distinct()
    by_day = Window.partitionBy(F.weekday("snapshot_date")).orderBy("snapshot_date")
    dated = named.join(dates.withColumn("_before", F.lag("snapshot_date").over(by_day)), "snapshot_date")
    by_venue = Window.partitionBy("bank_id", "restaurant_id", F.weekday("snapshot_date")).orderBy("snapshot_date")
    last = F.lag(F.struct("snapshot_date", "best.discount_pct")).over(by_venue)
    step = F.signum(F.col("best.discount_pct") - F.col("_last.discount_pct"))
    change = (F.when(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_last.snapshot_date")), "new")
              .when(step > 0, "better").when(step < 0, "worse").otherwise("same"))
    everywhere = F.array_contains("best.location_ids", EVERY_BRANCH) | (F.col("category") == "Antojo")
    return dated.withColumn("_last", last).select(
        "snapshot_date", "bank_id", "restaurant_id", "name", "best.discount_pct", "best.discount_cap",
        F.when(everywhere, F.array(F.lit(EVERY_BRANCH))).otherwise(F.col("best.location_ids")).alias("location_ids"), change.alias("change"))


def best_banks(offers: DataFrame, banks: DataFrame) -> DataFrame:
    """For each number of banks the set worth most: the sum of its best discounts over all venues and weekdays.

    The best discount of a set is the sum of the steps between one bank's discount and the next lower one, over the steps
    that any bank of the set reaches.  So the offers are reduced to the height of the steps that each group of banks
    reaches, at most one row per group, and every set is judged by those.  Ties go to the first list of banks.
    """
    names = sorted(r["bank_id"] for r in banks.select("bank_id").distinct().limit(MOST_BANKS + 1).collect())
    if len(names) > MOST_BANKS:
        raise ValueError(f"more than {MOST_BANKS} banks have too many sets")
    bits = F.create_map(*[x for i, b in enumerate(names) for x in (F.lit(b), F.lit(1 << i))])
    kept = usable(offers.filter((F.col("restaurant_id") != "") & F.col("bank_id").isin(names)))
    best = kept.groupBy("restaurant_id", "weekday", "bank_id").agg(F.max("discount_pct").alias("pct"))
    ranked = Window.partitionBy("restaurant_id", "weekday").orderBy(F.desc("pct"), "bank_id")
    steps = (best.withColumn("bit", F.element_at(bits, F.col("bank_id"))).withColumn("group", F.sum("bit").over(ranked))
             .withColumn("height", F.col("pct") - F.coalesce(F.lead("pct").over(ranked), F.lit(0))))
    heights = np.zeros(1 << len(names), np.int64)
    for row in steps.groupBy("group").agg(F.sum("height").alias("height")).collect():
        heights[row["group"]] = row["height"]
    within = heights.reshape((2,) * len(names))
    for axis in range(len(names)):  # heights of all groups inside each set
        within = np.cumsum(within, axis=axis)
    missed = within.ravel()[::-1]  # what a set misses lies wholly in the other banks
    rows, before = [], 0
    for size in range(1, len(names) + 1):
        value, chosen = max(((int(heights.sum() - missed[sum(1 << i for i in s)]), s) for s in combinations(range(len(names)), size)),
                            key=lambda found: found[0])
        rows.append((size, [names[i] for i in chosen], value, value - before))
        before = value
    return offers.sparkSession.createDataFrame(rows, "size int, bank_ids array<string>, value bigint, gain bigint")
