"""Language of web pages by Bayesian fusion of their text, declared language, address and host.

The text gives a likelihood for each language, from runs of three bytes counted
over all labelled documents.  How far a declared language or an address ending
can be trusted, and which languages a host has, is learned from the pages:
their text posteriors are summed by declared language, by ending and by host.
A host leans on its ending and that on all pages while it has few pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.hashing import MIX, eight_bytes
from kindred.llm.pages import extract_text, host_of
from kindred.llm.texts import as_bytes, ship, slices
from kindred.settings import materialize

BITS = 13
#: Runs of three bytes overlap and repeat, so together they count as so many independent ones at most.
EVIDENCE = 40.0
#: Pages' worth of trust in the level above.
SMOOTHING = 5.0


def byte_runs(text: bytes) -> np.ndarray:
    """Table places of all runs of three bytes, ASCII letters in lower case."""
    padded = b" " + text.lower() + b" " * 8
    return ((eight_bytes(padded)[: len(text)] & np.uint64(0xFFFFFF)) * MIX >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class TextProfiles:
    languages: list[str]
    logs: np.ndarray  # of each place and language

    def likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Log likelihood of each text for each language; all equal for an empty text."""
        out = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            if text:
                runs = byte_runs(text)
                times = np.bincount(runs, minlength=1 << BITS) if len(runs) > 2000 else None
                total = times @ self.logs if times is not None else self.logs[runs].sum(0)
                out[i] = total * min(1.0, EVIDENCE / len(runs))
        return out


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TextProfiles:
    """Count the byte runs of every document that has a language."""
    fields = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text_")).where("lang is not null and text_ is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text_"):
                for language, text in zip(part.column("lang").to_pylist(), as_bytes(part, "text_")):
                    own = totals.setdefault(language, np.zeros(1 << BITS, np.int64))
                    own += np.bincount(byte_runs(text), minlength=1 << BITS)
        for language, own in totals.items():
            places = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(places), pa.string()), pa.array(places), pa.array(own[places])], names=["lang", "place", "n"])

    found = fields.mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.ones((1 << BITS, len(languages)))
    counts[found["place"].to_numpy(np.int64), np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else []] += found["n"].to_numpy(float)
    return TextProfiles(languages, np.log(counts / counts.sum(0)))


def identify_languages(pages: DataFrame, profiles: TextProfiles, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, lang, probability, text_lang)`` for every page.

    ``text_lang`` is what the text alone says, null without text.  A page
    without text, address and declared language gets the most common language.
    Without any labelled document all languages are null.  Repeated rows stay
    repeated.
    """
    texts = extract_text(pages, id_col, url_col, html_col)
    n, names = len(profiles.languages), texts.columns
    if not n:
        return texts.select(*names[:2], F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"))
    shipped = ship(pages, profiles)
    schema = texts.select(*names[:2], "language", F.lit(None).cast("array<double>").alias("likely"), F.lit(True).alias("has_text")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shipped()
        for batch in batches:
            for part in slices(batch, "text"):
                own = as_bytes(part, "text")
                likely = pa.array(list(learned.likelihoods(own)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column("language"), likely, pa.array([bool(t) for t in own])], names=schema.names)

    def normal(logs):
        """Probabilities from log values, in each row."""
        top = F.array_max(logs)
        powers = F.transform(logs, lambda x: F.exp(x - top))
        return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))

    host = host_of(url_col)
    scored = materialize(texts.mapInArrow(judge, schema).select(
        "*", host.alias("host_"), F.element_at(F.split(host, r"\."), -1).alias("ending_"),
        F.coalesce(F.regexp_extract(F.lower("language"), "^([a-z]+)", 1), F.lit("")).alias("declared_")))
    scored = scored.withColumn("posterior_", normal(F.col("likely")))

    def totals(*keys: str) -> DataFrame:
        """Posteriors summed over the pages that share ``keys``."""
        return scored.where("has_text").groupBy(*keys).agg(F.array(*(F.sum(F.col("posterior_")[i]) for i in range(n))).alias("sums_"))

    def lean(sums, prior):
        """Shares after adding ``SMOOTHING`` pages that follow ``prior``."""
        pages_ = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(sums, prior, lambda s, p: (s + SMOOTHING * p) / (pages_ + SMOOTHING))

    everything = totals().first()["sums_"]
    common = np.array([x or 0.0 for x in everything]) + 1.0
    common = F.array(*(F.lit(float(x)) for x in common / common.sum()))
    endings = totals("ending_").select("ending_", lean(F.col("sums_"), common).alias("ending_prior"))
    hosts = totals("host_", "ending_").join(endings, "ending_").select("host_", lean(F.col("sums_"), F.col("ending_prior")).alias("host_prior"))
    declared = totals("declared_").where("declared_ != ''").select("declared_", lean(F.col("sums_"), common).alias("declared_share"))

    joined = scored.join(hosts, "host_", "left").join(endings, "ending_", "left").join(declared, "declared_", "left")
    prior = F.coalesce("host_prior", "ending_prior", common)
    # the share of a language among pages that declare this, against its share among all, is the likelihood ratio of declaring it
    ratio = F.zip_with(F.coalesce("declared_share", common), common, lambda a, b: F.log(a) - F.log(b))
    fused = F.zip_with(F.zip_with("likely", prior, lambda a, b: a + F.log(b)), ratio, lambda a, b: a + b)
    final = joined.withColumn("fused_", normal(fused))
    labels = F.array(*map(F.lit, profiles.languages))

    def best(column: str):
        return F.element_at(labels, F.array_position(column, F.array_max(column)).cast("int"))

    return final.select(*names[:2], best("fused_").alias("lang"), F.array_max("fused_").alias("probability"), F.when(F.col("has_text"), best("posterior_")).alias("text_lang"))
