"""Benchmark decontamination with a positional inverted index over the training texts.

The index holds postings (document, position) of training words.  A benchmark phrase is found by intersecting the lists
of its rarest words, each shifted by the word's offset in the phrase: where the shifted lists agree, the phrase may start
there, and the few places left are compared word by word.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promocat.sources.tables import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Lower-cased words of a text column: runs of letters, digits and characters beyond ASCII."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, rarest: int = 2, near: int = 32,
                  one_in: int = 20) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) are passages of ``items`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.  Returns for each row: doc_id,
    n_words, n_hit (its words inside any passage), n_items, items_sha256 (hash of the sorted, comma-joined item ids),
    contaminated (at least one of ``one_in`` words is hit), and n_near_items: items with a passage in the text, or with one
    whose ``rarest`` rarest different words (of those that any text holds) all occur at nearly their own distances, shifted
    against each other by fewer than ``near`` words, as in a close paraphrase.
    A null or wordless text has no words and is clean; null or wordless items never match.  Repeated rows are judged
    alike and all returned; other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrase-index")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    phrases = stored(items.select("item_id", words("text").alias("item_words")).filter(F.size("item_words") > 0).distinct()
                     .withColumn("phrase", F.xxhash64("item_id", "item_words")), "phrases")
    places = phrases.select("phrase", F.posexplode("item_words").alias("place", "term"))
    terms = stored(places.select("term").distinct(), "terms")

    # How often each benchmark word occurs in the training texts; then the rarest words of every window.
    found = keyed.select(F.explode(words("text")).alias("term")).join(terms, "term")
    counts = stored(found.groupBy("term").count(), "counts")
    # A word that the training texts lack rules out its windows, so an inner join may drop those places first.
    ranked = places.join(counts, "term", "left").select("phrase", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "term").alias("entry"))
    ranked = ranked.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("entry.place", "entry.n", "entry.term"))).alias("entries"))
    starts = ranked.select("phrase", "entries", F.explode(F.expr(
        f"sequence(1, greatest(size(entries) - {window - 1}, 1))")).alias("start"))
    chosen = starts.select("phrase", F.sort_array(F.transform(
        F.slice("entries", F.col("start"), F.lit(window)),
        lambda e: F.struct(e["n"].alias("n"), e["term"].alias("term"), e["place"].alias("place")))).alias("e"))
    anchors = stored(chosen.filter(F.col("e")[0]["n"] > 0).select("phrase", F.explode(F.slice("e", 1, rarest)).alias("r"))
                     .select("phrase", "r.place", "r.term").distinct(), "anchors")
    # For near matches: the rarest different words of each window, without those that no text holds.
    different = F.filter("e", lambda e, k: (e["n"] > 0) & ~F.coalesce(F.get("e", k - 1)["term"] == e["term"], F.lit(False)))
    teams = stored(chosen.select("phrase", F.slice(different, 1, rarest).alias("team")).filter(F.size("team") == rarest).distinct()
                   .select("phrase", F.xxhash64("phrase", "team").alias("team_id"), F.explode("team").alias("r"))
                   .select("phrase", "team_id", "r.place", "r.term"), "teams")
    needed = anchors.groupBy("phrase").agg(F.count("*").alias("n_anchors"))

    # Postings of those words, shifted by their place in the item.
    postings = stored(keyed.select("key", F.posexplode(words("text")).alias("position", "term"))
                      .join(anchors.select("term").union(teams.select("term")).distinct(), "term"), "postings")
    shifted = postings.join(anchors, "term").select("key", "phrase", "place", (F.col("position") - F.col("place")).alias("shift"))
    least = F.least(F.lit(rarest), F.col("n_anchors"))
    aligned = stored(shifted.groupBy("key", "phrase", "shift").agg(F.count("*").alias("n"))
                     .join(needed, "phrase").filter(F.col("n") >= least).select("key", "phrase", "shift"), "aligned")
    nearby = Window.partitionBy("key", "team_id").orderBy("shift").rangeBetween(1 - near, 0)
    close = (postings.join(teams, "term").select("key", "phrase", "team_id", "place", (F.col("position") - F.col("place")).alias("shift"))
             .withColumn("met", F.size(F.collect_set("place").over(nearby))).filter(F.col("met") == rarest)
             .select("key", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase").select("key", "item_id"))

    # Compare what is left word by word: '1' where document and item agree, and a passage is a full run of them.
    texts = keyed.join(aligned.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).select("key", words("text").alias("doc_words"))
    agree = (texts.join(aligned, "key").join(phrases, "phrase")
             .withColumn("flags", F.array_join(F.transform("item_words", lambda w, i: F.when(
                 (F.col("shift") + i >= 0) & (F.get("doc_words", F.greatest(F.col("shift") + i, F.lit(0))) == w), "1").otherwise("0")), ""))
             .withColumn("width", F.least(F.lit(window), F.size("item_words")))
             .select("key", "item_id", "shift", "flags", "width"))
    hits = stored(agree.select("key", "item_id", "width", "shift", F.explode(F.expr(
                      "filter(sequence(0, length(flags) - width), i -> substring(flags, i + 1, width) = repeat('1', width))")).alias("i"))
                  .select("key", "item_id", (F.col("shift") + F.col("i")).alias("begin"), (F.col("shift") + F.col("i") + F.col("width")).alias("end")), "hits")
    spans = hits.groupBy("key", "begin").agg(F.max("end").alias("end"))
    before = "max(end) OVER (PARTITION BY key ORDER BY begin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    covered = (spans.withColumn("reached", F.expr(before)).groupBy("key")
               .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce("reached", "begin")))).alias("n_hit")))
    named = (hits.select("key", F.col("item_id").cast("string").alias("item")).distinct().groupBy("key")
             .agg(F.count("item").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("item_ids")))
    near_items = close.union(hits.select("key", "item_id")).groupBy("key").agg(F.countDistinct("item_id").alias("n_near_items"))
    judged = covered.join(named, "key").join(near_items, "key", "full")
    counted = keyed.select("key", "doc_id", F.size(words("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(judged, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("item_ids", F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"))
