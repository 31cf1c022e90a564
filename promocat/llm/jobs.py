"""Jobs that prepare the stored tables of a text corpus; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.llm import (bit_packing, decontaminate, language, lexical_search, masked_lm, near_copies, outliers, packing,
                          pieces, private_data, url_rules)
from promocat.sources.tables import table, work_dir

SITE_RULES = [url_rules.Rule("net/", "block"), url_rules.Rule("example.net/en/", "allow"),
              url_rules.Rule("example.com/de/", "block"), url_rules.Rule("org/fr/", "allow"),
              url_rules.Rule("spam hosts", "block", "*spam*/**")]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 13 benchmark words in every document."""
    return decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = table(spark, root, "documents")
    model = language.fit(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by the rules for its site."""
    return url_rules.judge_urls(table(spark, root, "pages"), SITE_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file())


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 3 bits."""
    return near_copies.near_copies(table(spark, root, "documents"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents in bit-packed files, read them back and digest them."""
    path = f"{work_dir(spark, 'token-ids')}/ids"
    bit_packing.write_ids(table(spark, root, "documents"), path, tokenizer_file())
    return bit_packing.id_digests(bit_packing.read_ids(spark, path))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of exact matches, and all spans."""
    docs = table(spark, root, "documents")
    found = private_data.find_private(docs.select("doc_id", "text"), private_data.fit(docs))
    kinds = F.transform(F.split("exact", ","), lambda s: F.substring_index(s, ":", 1))
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return (found.select("doc_id", kinds.alias("kinds"), "exact", "spans")
            .select("doc_id", *map(count, private_data.KINDS), F.sha2("exact", 256).alias("base_sha256"), "spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return outliers.judge_quality(table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the whole corpus."""
    tokens = masked_lm.token_table(table(spark, root, "documents"), tokenizer_file())
    return masked_lm.score_texts(tokens, masked_lm.fit(tokens, tokenizer_file()))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the SentencePiece model, decode the ids again, and digest both."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(table(spark, root, "documents").select("doc_id", "text"), model)
    return pieces.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
