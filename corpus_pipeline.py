"""Preparation of a training corpus: languages, near copies, benchmark passages, personal data, packed sequences.

Each stage takes the documents that the one before it kept, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.llm import decontaminate, language, near_copies, packing, private_data
from promocat.llm.jobs import tokenizer_file
from promocat.sources.tables import table, work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with the language found; texts without letters go."""
    found = language.identify(docs, language.fit(docs))
    return found.filter("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row``, stored so that it stays the same; a doc_id may be missing or repeated."""
    path = f"{work_dir(spark, 'numbered')}/docs"
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def by_row(rows: DataFrame) -> DataFrame:
    """The texts with their row in place of the doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "text")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = numbered(spark, docs)
    groups = near_copies.near_copies(by_row(rows), shingle_words=3, max_bits=3).select(F.col("doc_id").alias("row"), "component_id")
    first = (groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row"))
    return rows.join(first, "row", "left_semi").select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    rows = numbered(spark, docs)
    judged = decontaminate.contamination(by_row(rows), table(spark, root, "benchmark"))
    return rows.join(judged.filter("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select(*COLUMNS)


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = private_data.find_private(docs, private_data.fit(docs))
    return (found.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("clean_text").cast("long"))
            .select(*COLUMNS))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [("languages", known_language), ("near_copies", one_of_each), ("benchmarks", without_benchmarks),
          ("private_data", without_private_data), ("sequences", sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``; returns the pieces of the packed sequences."""
    folder, docs = work_dir(spark, "corpus"), table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
