"""Quality rules: fixed limits, and robust outliers among the documents of a language and source.

Five statistics of every text are compared with those of its group by Mahalanobis distance.  Mean and covariance come
from the half of the group that lies closest together (minimum covariance determinant), found by repeating: estimate,
measure all, keep the closer half.  All steps are DataFrame operations, and groups are only ever summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promocat.sources.tables import work_dir

BLANKS, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"
# Statistics and the least spread that counts: a group that agrees more closely is treated as if it varied this much.
SPREADS = {"word_length": 0.6, "symbols": 0.25, "dup_lines": 0.15, "repeats": 0.15, "size": 0.8}
MEDIAN_CHI2, CUTOFF_CHI2 = 4.351, 25.74  # of 5 degrees of freedom: the median and the 99.99% point


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``."""
    text = F.coalesce("text", F.lit(""))
    removed = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0), lambda x: F.xxhash64(x))
    names = docs.columns
    step = docs.select(*names, F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "").alias("_w"), lines.alias("_l"),
                       removed(BLANKS).cast("long").alias("word_chars"), (F.length(text) - removed(SYMBOLS)).cast("long").alias("n_symbols"))
    counts = [*names, "word_chars", "n_symbols"]
    # One number for each window of three words; windows past the end are cut off.
    windows = F.slice(F.transform("_w", lambda w, i: F.xxhash64(w, F.get("_w", i + 1), F.get("_w", i + 2))), F.lit(1),
                      F.greatest(F.size("_w") - 2, F.lit(0)))
    step = step.select(*counts, F.size("_w").cast("long").alias("n_words"),
                       (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"), windows.alias("_h"))
    counts += ["n_words", "n_dup_lines"]
    # Sorted with their places, equal windows are neighbours; texts without any need no sorting.
    placed = F.when(F.size(F.array_distinct("_h")) < F.size("_h"), F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    step = step.select(*counts, placed.alias("_s"))
    same = lambda e, k: F.coalesce(F.get("_s", k)["h"] == e["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_s", lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"]))
    step = step.select(*counts, places.alias("_p"))
    covered = F.aggregate("_p", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return step.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def standardised(names: list[str]) -> list[Column]:
    """Uncorrelated coordinates of a row, by forward substitution with the group's Cholesky factor (struct ``f``)."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"f.m{i}")
        for j in range(i):
            rest = rest - F.col(f"f.l{i}{j}") * F.col(f"_z{j}")
        solved.append((rest / F.col(f"f.l{i}{i}")))
    return solved


def with_distance(rows: DataFrame, factors: DataFrame, groups: list[str], names: list[str]) -> DataFrame:
    condition = [rows[g].eqNullSafe(factors[f"_{g}"]) for g in groups]
    out = rows.join(factors, condition, "left")
    for i, z in enumerate(standardised(names)):
        out = out.withColumn(f"_z{i}", z)
    return out.withColumn("distance", sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, len(names))), F.col("_z0") * F.col("_z0"))
                          ).select(*rows.columns, "distance")


def factors_of(rows: DataFrame, groups: list[str], names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, with the least spreads added."""
    size = range(len(names))
    out = rows.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) + (SPREADS[names[i]] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i in size for j in range(i + 1)])
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select(*[f"_{g}" for g in groups], F.struct(*[f"m{i}" for i in size], *[f"l{i}{j}" for i in size for j in range(i + 1)]).alias("f"))


def judge_quality(docs: DataFrame, steps: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) judged: the counts of ``text_counts``, base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated windows of three words.  Of the others, those
    far from their group in language and source are not kept.  Null languages and sources are groups like any other; a
    null text has no words and fails.  A group too small or too uniform to vary is measured by the least spreads.
    Repeated rows count as often as they occur.
    """
    spark, groups, names = docs.sparkSession, ["lang", "source"], list(SPREADS)
    folder = f"{work_dir(spark, 'quality')}/counts"
    counted = text_counts(docs.select("doc_id", "lang", "source", "text")).drop("text")
    n = F.greatest("n_words", F.lit(1))
    counted.select("*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
                   (F.col("word_chars") / n).alias("word_length"), F.log1p(100 * F.col("n_symbols") / n).alias("symbols"),
                   F.log1p(10 * F.col("n_dup_lines") / n).alias("dup_lines"), (F.col("n_repeat_words") / n).alias("repeats"),
                   F.log1p("n_words").alias("size")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sound = rows.filter("not base_failed")
    middle = sound.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.struct(
        *[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(names)],
        *[F.lit(SPREADS[names[i]] if i == j else 0.0).alias(f"l{i}{j}") for i in range(len(names)) for j in range(i + 1)]).alias("f"))
    factors = middle
    for step in range(steps):
        measured = with_distance(sound, factors, groups, names)
        half = measured.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.percentile_approx("distance", 0.5).alias("half"))
        closer = measured.join(half, [measured[g].eqNullSafe(half[f"_{g}"]) for g in groups]).filter("distance <= half").select(*sound.columns)
        path = f"{folder}-{step}"
        factors_of(closer, groups, names).write.parquet(path)
        factors = spark.read.parquet(path)
    measured = with_distance(rows, factors, groups, names)
    # The closer half varies less than the whole group; its median distance says by how much.
    scale = (measured.filter("not base_failed").groupBy(*[F.col(g).alias(f"_{g}") for g in groups])
             .agg(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN_CHI2, F.lit(1.0)).alias("scale")))
    judged = measured.join(scale, [measured[g].eqNullSafe(scale[f"_{g}"]) for g in groups], "left")
    distance = F.col("distance") / F.col("scale")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(distance <= CUTOFF_CHI2, F.lit(True))).alias("kept"), distance.alias("distance"))
