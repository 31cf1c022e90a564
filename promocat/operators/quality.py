"""Data quality: feed policy, offer alerts, integrity, QA checks, report status and publishing.

Run artifacts are rows of ``run_artifacts`` (one per file written by a run,
``zone`` = raw, curated, qa or public).  A run is (bank_id, dt, run_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Names of the seven QA checks, in report order.
CHECKS = ["M1_volume", "M2_location", "M3_valid_days", "M4_card_type", "M5_discount_range",
          "M6_unlimited", "M7_expiry"]
RUN = ["bank_id", "dt", "run_id"]


def empty_feed_policy(feed_of_day: DataFrame, banks: DataFrame, allow_empty: list[str]) -> DataFrame:
    """Per expected source: distinct records landed, and ``ok``, ``warn`` (allow-listed) or ``fail``."""
    counts = feed_of_day.groupBy(F.col("source").alias("bank_id")).agg(
        F.count_distinct("record_id").alias("records"))
    out = banks.select("bank_id").join(counts, "bank_id", "left") \
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    result = (F.when(F.col("records") > 0, "ok")
              .when(F.col("bank_id").isin(*allow_empty), "warn").otherwise("fail"))
    return out.select("bank_id", "records", result.alias("result"))


def offer_outliers(offers: DataFrame) -> DataFrame:
    """One alert per broken rule: ``high_discount`` (over 50 and at most 100),
    ``unknown_place`` (place ``n/a``), ``missing_venue`` (NULL or empty venue id).

    Only the high-discount alert carries the discount.  All rules are read in
    one scan and exploded from an array of the alerts that apply.
    """
    alerts = F.array_compact(F.array(
        F.when((F.col("discount_pct") > 50) & (F.col("discount_pct") <= 100),
               F.struct(F.lit("high_discount").alias("alert"), F.col("discount_pct").alias("discount_pct"))),
        F.when(F.col("location_id") == "n/a",
               F.struct(F.lit("unknown_place").alias("alert"), F.lit(None).cast("int").alias("discount_pct"))),
        F.when(F.col("restaurant_id").isNull() | (F.col("restaurant_id") == ""),
               F.struct(F.lit("missing_venue").alias("alert"), F.lit(None).cast("int").alias("discount_pct")))))
    return offers.select("offer_id", F.explode(alerts).alias("_a")).select("offer_id", "_a.alert", "_a.discount_pct")


def integrity_violations(offers: DataFrame, banks: DataFrame, places: DataFrame,
                         cards: DataFrame) -> DataFrame:
    """One row per (offer_id, violation): missing venue, orphan bank, place or card,
    and a card that belongs to another bank.  Replaces database constraints."""
    b = banks.select(F.col("bank_id").alias("_bank")).distinct()
    p = places.select(F.col("location_id").alias("_place")).distinct()
    c = cards.select(F.col("card_type_id").alias("_card"), F.col("bank_id").alias("_card_bank"))
    joined = (offers.join(b, F.col("bank_id") == F.col("_bank"), "left")
              .join(p, F.col("location_id") == F.col("_place"), "left")
              .join(c, F.col("card_type_id") == F.col("_card"), "left"))
    rules = [
        ("missing_venue", F.col("restaurant_id").isNull() | (F.col("restaurant_id") == "")),
        ("orphan_bank", F.col("_bank").isNull()),
        ("orphan_place", F.col("_place").isNull()),
        ("orphan_card", F.col("card_type_id").isNotNull() & F.col("_card").isNull()),
        ("orphan_card_bank", F.col("_card").isNotNull() & ~F.col("_card_bank").eqNullSafe(F.col("bank_id"))),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return joined.select("offer_id", F.explode(found).alias("violation")).distinct()


def _status(measure: Column, warn_below: float, fail_below: float) -> Column:
    return (F.when(measure < fail_below, "FAIL").when(measure < warn_below, "WARN").otherwise("PASS"))


def feed_run_stats(feed: DataFrame) -> DataFrame:
    """Per bank and day, of its last run: ``feed_run_id``, records marked unlimited that print a cap
    (``m6_bad``), and the share with an expiry text (``m7``)."""
    per_run = feed.groupBy(F.col("source").alias("bank_id"), "dt", "run_id").agg(
        F.count_if(F.col("cap_unlimited") & F.col("discount_cap").rlike("[1-9]")).alias("m6_bad"),
        (F.count("expiration_date") / F.count("*")).alias("m7"))
    last = F.max_by(F.struct(F.col("run_id").alias("feed_run_id"), "m6_bad", "m7"), "run_id").alias("_r")
    return per_run.groupBy("bank_id", "dt").agg(last).select("bank_id", "dt", "_r.*")


def quality_checks(curated: DataFrame, group: list[str], allow_empty: list[str] | None = None,
                   place: str = "location_id", days: str = "valid_days", card: str = "card_type_id",
                   discount: str = "discount_pct", cap: str = "discount_cap",
                   unlimited: str = "discount_cap_is_unlimited", expiry: str = "expiration_date",
                   source: str = "bank_id", runs: DataFrame | None = None) -> DataFrame:
    """Checks M1-M7 per group (usually source and run), one aggregation pass.

    M1 volume fails at zero rows (warns for allow-listed sources); M2-M4 are
    the shares with a place, a usable day label and a card (WARN below 0.9,
    FAIL below 0.5); M5 fails on a discount outside 0-100 and warns on a zero or
    NULL one; M6 fails when a row marked unlimited has a cap; M7 warns when
    fewer than half have an expiry.  ``passed`` is true when nothing fails.
    Column names are parameters, so any curated layout can be checked.  With ``runs`` (see
    ``feed_run_stats``) a run without curated rows is checked too, and M6 and M7 are those of its records.
    """
    allow_empty = allow_empty or []
    cols = set(curated.columns)

    def share(cond: Column) -> Column:
        return F.count_if(cond) / F.greatest(F.count("*"), F.lit(1))

    def has(c: str) -> Column:
        return F.col(c).isNotNull() if c in cols else F.lit(False)

    usable_days = (has(days) & (F.trim(F.col(days)) != "") & (F.col(days) != "Consultar")) if days in cols \
        else F.lit(False)
    aggs = [F.count("*").alias("rows"),
            share(has(place)).alias("m2"), share(usable_days).alias("m3"), share(has(card)).alias("m4"),
            F.count_if((F.col(discount) < 0) | (F.col(discount) > 100)).alias("m5_bad") if discount in cols
            else F.lit(0).alias("m5_bad"),
            F.count_if(F.col(discount).isNull() | (F.col(discount) == 0)).alias("m5_weak") if discount in cols
            else F.lit(0).alias("m5_weak"),
            F.count_if(F.col(unlimited) & F.col(cap).isNotNull()).alias("m6_bad")
            if unlimited in cols and cap in cols else F.lit(0).alias("m6_bad"),
            share(has(expiry)).alias("m7")]
    stats = curated.groupBy(*group).agg(*aggs)
    if runs is not None:
        stats = (stats.drop("m6_bad", "m7").join(runs, [source, "dt"], "full")
                 .withColumn("run_id", F.coalesce("run_id", "feed_run_id"))
                 .na.fill(0, ["rows", "m2", "m3", "m4", "m5_bad", "m5_weak", "m6_bad", "m7"]))
    m1 = F.when(F.col("rows") > 0, "PASS").when(F.col(source).isin(*allow_empty), "WARN").otherwise("FAIL") \
        if source in group else F.when(F.col("rows") > 0, "PASS").otherwise("FAIL")
    m5 = F.when(F.col("m5_bad") > 0, "FAIL").when(F.col("m5_weak") > 0, "WARN").otherwise("PASS")
    m6 = F.when(F.col("m6_bad") > 0, "FAIL").otherwise("PASS")
    m7 = F.when(F.col("m7") < 0.5, "WARN").otherwise("PASS")
    statuses = [m1, _status(F.col("m2"), 0.9, 0.5), _status(F.col("m3"), 0.9, 0.5),
                _status(F.col("m4"), 0.9, 0.5), m5, m6, m7]
    details = [F.format_string("rows=%d", "rows"), F.format_string("M2=%.3f", "m2"),
               F.format_string("M3=%.3f", "m3"), F.format_string("M4=%.3f", "m4"),
               F.format_string("bad=%d zero=%d", "m5_bad", "m5_weak"), F.format_string("bad=%d", "m6_bad"),
               F.format_string("M7=%.3f", "m7")]
    checks = F.create_map(*[x for name, st, de in zip(CHECKS, statuses, details)
                            for x in (F.lit(name), F.struct(st.alias("status"), de.alias("detail")))])
    out = stats.select(*group, F.col("rows").alias("record_count"), checks.alias("checks"))
    failed = F.exists(F.map_values("checks"), lambda v: v["status"] == "FAIL")
    return out.withColumn("passed", ~failed)


def latest_run(artifacts: DataFrame, banks: DataFrame, dates: list[str]) -> DataFrame:
    """Per bank: the first date of ``dates`` that has a QA report, then its greatest run."""
    prefs = F.array(*[F.lit(d).cast("date") for d in dates])
    qa = (artifacts.filter((F.col("zone") == "qa") & F.col("dt").isin(*[F.lit(d).cast("date") for d in dates]))
          .withColumn("_rank", F.array_position(prefs, F.col("dt")))
          .groupBy("bank_id", "dt", "_rank").agg(F.max("run_id").alias("run_id")))
    w = Window.partitionBy("bank_id").orderBy("_rank")
    best = qa.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("bank_id", "dt", "run_id")
    return banks.select("bank_id").join(best, "bank_id", "left")


def _latest_per(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def quality_matrix(artifacts: DataFrame, banks: DataFrame, checks: list[str] = CHECKS) -> DataFrame:
    """Source x check statuses of each source's newest QA report, ``N/A`` for gaps."""
    qa = artifacts.filter(F.col("zone") == "qa")
    newest = _latest_per(qa, ["bank_id"], [F.col("dt").desc(), F.col("run_id").desc(), F.col("written_at").desc()])
    names = F.array(*[F.lit(c) for c in checks])
    grid = banks.select("bank_id").select("bank_id", F.explode(names).alias("check"))
    joined = grid.join(newest.select("bank_id", "checks", "passed", F.lit(True).alias("_has")), "bank_id", "left")
    status = F.coalesce(F.try_element_at(F.col("checks"), F.col("check"))["status"], F.lit("N/A"))
    all_passed = F.when(F.col("_has"), F.coalesce(F.col("passed"), F.lit(False)))
    return joined.select("bank_id", "check", status.alias("status"), all_passed.alias("all_passed"))


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


def stage_completeness(artifacts: DataFrame, banks: DataFrame) -> DataFrame:
    """For each bank's newest raw run: curated and QA present, published, count, pass flag."""
    raw = artifacts.filter(F.col("zone") == "raw")
    newest_raw = _latest_per(raw, ["bank_id"], [F.col("dt").desc(), F.col("run_id").desc(),
                                                 F.col("written_at").desc()])
    run = newest_raw.select(*RUN, "record_count")
    zones = (artifacts.join(run.select(*RUN), RUN, "left_semi")
             .groupBy(*RUN).agg(F.count_if(F.col("zone") == "curated").alias("_cur"),
                                F.count_if(F.col("zone") == "qa").alias("_qa"),
                                F.count_if(F.col("zone") == "public").alias("_pub"),
                                F.max_by(F.when(F.col("zone") == "qa", F.struct("passed")),
                                         F.when(F.col("zone") == "qa", F.col("written_at"))).alias("_passed")))
    out = banks.select("bank_id").join(run, "bank_id", "left").join(zones, RUN, "left")
    return out.select("bank_id", "dt", "run_id", _flag("_cur").alias("has_curated"), _flag("_qa").alias("has_qa"),
                      _flag("_pub").alias("published"), "record_count", F.col("_passed.passed").alias("passed"))


def passing_runs(artifacts: DataFrame) -> DataFrame:
    """Runs whose newest QA report passed and that have a curated file, with the curated count."""
    qa = _latest_per(artifacts.filter(F.col("zone") == "qa"), RUN, [F.col("written_at").desc()])
    curated = _latest_per(artifacts.filter(F.col("zone") == "curated"), RUN, [F.col("written_at").desc()])
    return (qa.filter(F.coalesce(F.col("passed"), F.lit(False)))
            .select(*RUN).join(curated.select(*RUN, "record_count"), RUN))


def publish_choice(artifacts: DataFrame, banks: DataFrame) -> DataFrame:
    """Per bank, the passing run with the greatest (dt, run_id); NULLs when none passes.

    A source whose newest run fails keeps its earlier passing run, so a failing
    or empty run never replaces published data.
    """
    best = _latest_per(passing_runs(artifacts), ["bank_id"], [F.col("dt").desc(), F.col("run_id").desc()])
    return banks.select("bank_id").join(best, "bank_id", "left").select(
        "bank_id", F.col("dt").alias("published_dt"), F.col("run_id").alias("published_run_id"), "record_count")
