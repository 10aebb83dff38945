"""Licence scan: text blocks that contain the words of a licence template, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words.  The words of all templates are
ordered by how many documents have them, rarest first.  A block that shares
enough words with a template must share one of its rarest words, so only those
are joined; the numbers of words and the positions of the shared word rule out
most of the other pairs before the words are compared.  Everything is an
expression or a join: no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that start in a block; blocks overlap by the words of the longest template.
STRIDE = 32
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """``share`` of the distinct words must be in a block; a phrase must also stand there word for word."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


TEMPLATES = (
    Template("cc-by", "cc by", 1, True),
    Template("gpl", "general public license", 1, True),
    Template("reserved", "all rights reserved", 1, True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.expr("cast(array() as array<string>)")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: id, n_words, the places of the phrases, the labels found and the best share.

    ``phrase_labels`` and ``labels`` are sorted arrays.  Null and empty texts
    have no words and no labels.  Repeated rows stay repeated.  ``templates`` is
    a short list; it is the only thing that is broadcast.
    """
    vocabulary = sorted({w for t in templates for w in t.words})
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    known = texts.select(F.explode(F.array_intersect(strings(vocabulary), "words")).alias("word"))
    times = {r["word"]: r["count"] for r in known.groupBy("word").count().collect()}  # one row per template word
    ordered = sorted(vocabulary, key=lambda w: (times.get(w, 0), w))

    rows = []
    for t in templates:
        own = sorted(set(t.words), key=ordered.index)
        least = math.ceil(t.share * len(own) - 1e-9)
        rows += [(w, i, len(own), least, t.label, t.phrase, t.words, own) for i, w in enumerate(own[: len(own) - least + 1])]
    index = docs.sparkSession.createDataFrame(
        rows, "word string, place int, n int, least int, label string, phrase boolean, text array<string>, own array<string>")
    first_words = sorted({r[0] for r in rows})

    longest = max(len(t.words) for t in templates)
    starts = F.when(F.arrays_overlap("words", strings(first_words)), F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRIDE)))
    blocks = texts.select("id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("bigint").alias("n_words"), "words", starts.alias("starts"))
    blocks = blocks.select("id", "row", "n_words", "words", F.explode_outer("starts").alias("start"))
    blocks = blocks.select("id", "row", "n_words", "start", F.slice("words", F.col("start") + 1, F.lit(STRIDE + longest - 1)).alias("block"))
    shared = F.array_intersect(strings(ordered), "block")  # in the order of the first
    tokens = blocks.withColumn("has", shared).select("*", F.posexplode_outer("has").alias("at", "word"))

    enough = F.least(F.col("n") - F.col("place"), F.size("has") - F.col("at")) >= F.col("least")
    pairs = tokens.join(F.broadcast(index), (tokens["word"] == index["word"]) & enough, "left").drop(index["word"])
    common = F.array_intersect("own", "has")
    hit = (F.element_at(common, 1) == F.col("word")) & (F.size(common) >= F.col("least"))  # once for each block and template
    size = F.size("text")
    last = F.least(F.lit(STRIDE), F.size("block") - size + 1)
    places = F.when(hit & F.col("phrase") & (last > 0), F.filter(F.sequence(F.lit(0), last - 1), lambda p: F.slice("block", p + 1, size) == F.col("text")))
    found = pairs.select("id", "row", "n_words", "start", "label", "phrase", places.alias("places"), F.when(hit, F.size(common) / F.col("n")).alias("share"))
    stands = F.size("places") > 0
    counted = F.when(F.col("phrase"), stands).otherwise(F.col("share").isNotNull())
    return found.groupBy("row", "id", "n_words").agg(
        F.coalesce(F.sum(F.when(stands, F.size("places"))), F.lit(0)).cast("bigint").alias("n_places"),
        F.min(F.when(stands, F.col("start") + F.element_at("places", 1))).cast("bigint").alias("first_word"),
        F.max(F.when(stands, F.col("start") + F.element_at("places", -1))).cast("bigint").alias("last_word"),
        F.array_sort(F.collect_set(F.when(stands, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(counted, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(counted, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
