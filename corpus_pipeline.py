"""A corpus pipeline: filter, deduplicate, decontaminate and pack the documents of a folder.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import decontaminate, jobs, line_dedup, packing, simhash, toxicity
from kindred.settings import new_work_dir
from kindred.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score above the toxicity threshold of their language."""
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of documents that an earlier document has too."""
    return line_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; one row per piece with its tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_passages),
    ("simhash_dedup", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
