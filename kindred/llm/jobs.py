"""The corpus jobs: each reads the tables of a folder, runs one operator over all rows and returns its figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import (
    decontaminate, language_id, language_model, licenses, line_dedup, packing, pages, quality, search, simhash, toxicity, url_rules,
    whitening,
)
from kindred.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"

#: Sites and sections to take or leave, by host and path.
SITE_RULES = (
    url_rules.Rule("org/", url_rules.ALLOW), url_rules.Rule("example.org/es/", url_rules.BLOCK),
    url_rules.Rule("example.org/en/1", url_rules.BLOCK), url_rules.Rule("com/fr/", url_rules.ALLOW),
    url_rules.Rule("com/de/", url_rules.BLOCK),
)


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, by a model that a fifth of the labels is held out from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a stretch of ten shared with a benchmark item, and those items."""
    found = decontaminate.find_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct(F.filter("matches.item_id", lambda x: x.isNotNull()))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max("matches.length").alias("longest_match"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; one row per piece, without the tokens themselves."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False).drop("ids")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality model for every document."""
    docs = read_table(spark, tables_dir, "documents")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = pages.extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page, with profiles learned from all documents."""
    profiles = language_id.learn_profiles(read_table(spark, tables_dir, "documents"))
    return language_id.identify_languages(read_table(spark, tables_dir, "pages"), profiles)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; the model learns from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.learn(docs.where(~held_out))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a corpus knows about it."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in up to 32 whitened components; one row for each of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(x) for x in model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take or leave every page, by its address alone."""
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")
