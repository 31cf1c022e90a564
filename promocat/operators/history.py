"""Snapshots and change detection between daily offer snapshots.

Snapshots are stored partitioned by ``snapshot_date``.  A diff pairs each
snapshot date D with P, the latest snapshot date strictly before it, and
labels offers with one full outer join on (D, offer_id): the join key spreads
evenly, unlike the place or venue columns, which have hot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACT_COLUMNS = ["offer_id", "restaurant_id", "bank_id", "card_type_id", "location_id", "valid_days",
                "discount_pct", "discount_cap"]
COMPARED = ["discount_pct", "valid_days", "discount_cap"]
DIFF_COLUMNS = ["diff_date", "diff_type", "offer_id", "restaurant_id", "bank_id", "card_type_id", "location_id",
                "valid_days", "discount_pct", "discount_cap", "prev_discount_pct", "prev_valid_days",
                "prev_discount_cap"]


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their predecessor ``prev_date`` (NULL for the first).

    One row per calendar date at most, so the ordering window is small.
    """
    dates = snapshots.select(F.col("snapshot_date").alias("diff_date")).distinct()
    w = Window.orderBy("diff_date")
    return dates.withColumn("prev_date", F.lag("diff_date").over(w))


def previous_snapshot(snapshots: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """For each calendar day in [first_day, last_day], the latest snapshot date before it."""
    days = snapshots.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    return as_of_previous(days, snapshots.select("snapshot_date").distinct())


def as_of_previous(days: DataFrame, dates: DataFrame) -> DataFrame:
    """As-of lookup of the greatest ``snapshot_date`` strictly before each ``day``.

    Days and snapshot dates are interleaved in one ordered pass; both sets hold
    at most one row per calendar date.
    """
    marks = days.select(F.col("day").alias("_d"), F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_s")) \
        .unionByName(dates.select(F.col("snapshot_date").alias("_d"), F.lit(0).alias("_kind"),
                                  F.col("snapshot_date").alias("_s")))
    w = Window.orderBy("_d", F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.withColumn("prev_snapshot_date", F.last("_s", ignorenulls=True).over(w))
    # A snapshot on the same day sorts after the day itself, so it is never "before" it.
    return found.filter(F.col("_kind") == 1).select(F.col("_d").alias("day"), "prev_snapshot_date")


def _diff_rows(cur: DataFrame, prev: DataFrame, keys: list[str]) -> DataFrame:
    c = cur.select(*keys, *[F.col(x).alias(f"c_{x}") for x in FACT_COLUMNS if x not in keys],
                   F.lit(True).alias("_in_c"))
    p = prev.select(*keys, *[F.col(x).alias(f"p_{x}") for x in FACT_COLUMNS if x not in keys],
                    F.lit(True).alias("_in_p"))
    joined = c.join(p, keys, "full_outer")
    in_c, in_p = F.col("_in_c").isNotNull(), F.col("_in_p").isNotNull()
    changed = None
    for x in COMPARED:
        d = ~F.col(f"c_{x}").eqNullSafe(F.col(f"p_{x}"))
        changed = d if changed is None else changed | d
    kind = (F.when(in_c & ~in_p, "added").when(in_p & ~in_c, "removed")
            .when(in_c & in_p & changed, "changed"))
    labeled = joined.withColumn("diff_type", kind).filter(F.col("diff_type").isNotNull())
    cols = [F.col(k) for k in keys] + [F.col("diff_type")]
    for x in FACT_COLUMNS:
        if x in keys:
            continue
        cols.append(F.when(F.col("diff_type") == "removed", F.col(f"p_{x}")).otherwise(F.col(f"c_{x}")).alias(x))
    for x in COMPARED:
        cols.append(F.when(F.col("diff_type") == "changed", F.col(f"p_{x}")).alias(f"prev_{x}"))
    return labeled.select(*cols)


def diff_all(snapshots: DataFrame) -> DataFrame:
    """Change rows of every snapshot date against its predecessor, as one history."""
    pairs = F.broadcast(snapshot_dates(snapshots).filter(F.col("prev_date").isNotNull()))
    cur = snapshots.join(pairs, snapshots["snapshot_date"] == pairs["diff_date"]).select("diff_date", *FACT_COLUMNS)
    prev = snapshots.join(pairs, snapshots["snapshot_date"] == pairs["prev_date"]).select("diff_date", *FACT_COLUMNS)
    return _diff_rows(cur, prev, ["diff_date", "offer_id"]).select(*DIFF_COLUMNS)


def diff_for_date(snapshots: DataFrame, day: str) -> DataFrame:
    """Change rows of snapshot ``day`` against the latest earlier snapshot.

    Empty when the day has no rows or no earlier snapshot exists.  Only the two
    dates' partitions are read.
    """
    d = F.lit(day).cast("date")
    days = snapshots.select("snapshot_date")
    prev_date = days.filter(F.col("snapshot_date") < d).agg(F.max("snapshot_date")).scalar()
    has_rows = days.filter(F.col("snapshot_date") == d).agg(F.count("*") > 0).scalar()
    cur = snapshots.filter(F.col("snapshot_date") == d).select(F.lit(d).alias("diff_date"), *FACT_COLUMNS)
    prev = snapshots.filter((F.col("snapshot_date") == prev_date) & has_rows) \
                    .select(F.lit(d).alias("diff_date"), *FACT_COLUMNS)
    rows = _diff_rows(cur.filter(prev_date.isNotNull()), prev, ["diff_date", "offer_id"])
    return rows.select(*DIFF_COLUMNS)


def diff_summary(snapshots: DataFrame, diffs: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last snapshot: counts, totals and a status.

    ``empty_current`` (no offers that day, all counts 0) is tested first, then
    ``no_previous_snapshot`` (only the current total), else ``ok``.  For ``ok``
    rows current_total = previous_total + added - removed.
    """
    totals = snapshots.groupBy("snapshot_date").agg(F.count_distinct("offer_id").alias("_total"))
    bounds = totals.agg(F.min("snapshot_date").alias("_a"), F.max("snapshot_date").alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("day"))
    prev = as_of_previous(days, totals.select("snapshot_date"))
    counts = diffs.groupBy("diff_date").agg(
        F.count_if(F.col("diff_type") == "added").alias("_added"),
        F.count_if(F.col("diff_type") == "removed").alias("_removed"),
        F.count_if(F.col("diff_type") == "changed").alias("_changed"))
    cur_t = totals.select(F.col("snapshot_date").alias("day"), F.col("_total").alias("_cur"))
    prev_t = totals.select(F.col("snapshot_date").alias("prev_snapshot_date"), F.col("_total").alias("_prev"))
    j = (prev.join(cur_t, "day", "left").join(prev_t, "prev_snapshot_date", "left")
         .join(counts, prev["day"] == counts["diff_date"], "left"))
    cur = F.coalesce(F.col("_cur"), F.lit(0))
    status = (F.when(cur == 0, "empty_current").when(F.col("prev_snapshot_date").isNull(), "no_previous_snapshot")
              .otherwise("ok"))
    ok = status == "ok"

    def n(c: Column) -> Column:
        return F.when(ok, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return j.select(F.col("day").alias("diff_date"), status.alias("status"),
                    F.when(ok, F.col("prev_snapshot_date")).alias("prev_snapshot_date"),
                    n(F.col("_added")).alias("added"), n(F.col("_removed")).alias("removed"),
                    n(F.col("_changed")).alias("changed"),
                    F.when(cur > 0, cur).otherwise(F.lit(0)).cast("bigint").alias("current_total"),
                    n(F.col("_prev")).alias("previous_total"))


def describe_changes(changed: DataFrame) -> DataFrame:
    """Readable old → new text of changed offers; NULL is written ``N/A``."""
    def show(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("N/A"))
    disc = ~F.col("discount_pct").eqNullSafe(F.col("prev_discount_pct"))
    days = ~F.col("valid_days").eqNullSafe(F.col("prev_valid_days"))
    d_txt = F.concat(F.lit("Descuento: "), show("prev_discount_pct"), F.lit("% → "), show("discount_pct"), F.lit("%"))
    w_txt = F.concat(F.lit("Días: "), show("prev_valid_days"), F.lit(" → "), show("valid_days"))
    text = (F.when(disc & days, F.concat(d_txt, F.lit(" | "), w_txt)).when(disc, d_txt).when(days, w_txt)
            .otherwise(F.lit("Tope cambiado")))
    return changed.select("offer_id", text.alias("change"))


def diff_details(diffs: DataFrame, venues: DataFrame, banks: DataFrame) -> DataFrame:
    """Added and removed offers with venue name (else its id) and bank name,
    by bank name, then discount descending (NULL last), then offer id."""
    rows = diffs.filter(F.col("diff_type").isin("added", "removed"))
    v = venues.select(F.col("restaurant_id").alias("_rid"), F.col("name").alias("_vname"))
    b = banks.select(F.col("bank_id").alias("_bid"), "bank_name")
    j = rows.join(v, rows["restaurant_id"] == v["_rid"], "left").join(b, rows["bank_id"] == b["_bid"], "left")
    return (j.select("diff_type", "offer_id", "bank_name",
                     F.coalesce(F.col("_vname"), F.col("restaurant_id")).alias("venue"),
                     "discount_pct", "valid_days", "location_id")
            .orderBy(F.col("bank_name").asc_nulls_last(), F.col("discount_pct").desc_nulls_last(), "offer_id"))


def latest_diff_counts(diffs: DataFrame) -> DataFrame:
    """Counts per change type on the newest date that has any diff row (zero if absent)."""
    latest = diffs.agg(F.max("diff_date").alias("_d"))
    rows = diffs.join(F.broadcast(latest), F.col("diff_date") == F.col("_d"), "left_semi")
    return rows.groupBy("diff_date").agg(
        F.count_if(F.col("diff_type") == "added").alias("added"),
        F.count_if(F.col("diff_type") == "removed").alias("removed"),
        F.count_if(F.col("diff_type") == "changed").alias("changed"))


def replace_slice(df: DataFrame, root: str, column: str, value: str) -> None:
    """Replace the rows of one partition value of a store with ``df``'s rows.

    Only the directory ``<root>/<column>=<value>`` is overwritten, so other
    partitions stay untouched.  An empty ``df`` leaves the partition without
    rows (dynamic partition overwrite would keep the old rows instead).
    """
    df.drop(column).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={value}")


def take_snapshot(facts: DataFrame, root: str, day: str, run_id: str | None = None) -> None:
    """Store the facts' eight columns (and run id) under ``day``, replacing that date."""
    cols = [F.lit(run_id).alias("run_id")] if run_id is not None else [F.col("run_id")]
    replace_slice(facts.select(*cols, *FACT_COLUMNS), root, "snapshot_date", day)


def write_partitioned(df: DataFrame, root: str, column: str) -> None:
    """Write a whole store partitioned by ``column`` (replacing the store); large values get several writers."""
    df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(root)


VERSION_COLUMNS = ["restaurant_id", "bank_id", "card_type_id", "location_id", "valid_days", "discount_pct", "discount_cap"]


def offer_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of each offer: successive snapshot dates on which it stays the same.

    A day without any snapshot does not end a version, a snapshot without the offer does.  Each offer is sorted once by
    date; its versions are then aggregated where they lie.
    """
    by_date = Window.orderBy("snapshot_date")  # one row per date
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("_n"), F.lead("snapshot_date").over(by_date).isNull().alias("_newest"))
    order = Window.partitionBy("offer_id").orderBy("snapshot_date")
    same = F.struct(*VERSION_COLUMNS)
    rows = snapshots.select("offer_id", "snapshot_date", *VERSION_COLUMNS).join(dates, "snapshot_date")
    last = F.lag("_n").over(order)
    reason = (F.when(last.isNull(), "new").when(last < F.col("_n") - 1, "returned")
              .when(~F.lag(same).over(order).eqNullSafe(same), "changed"))
    numbered = rows.withColumn("_reason", reason).withColumn("version", F.count("_reason").over(order).cast("int"))
    return numbered.groupBy("offer_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count("*").alias("snapshots"),
        F.bool_or("_newest").alias("is_current"), F.max("_reason").alias("reason"),
        F.first(same).alias("_same")).select(
        "offer_id", "version", "valid_from", "valid_to", "snapshots", "is_current", "reason", *[f"_same.{c}" for c in VERSION_COLUMNS])
