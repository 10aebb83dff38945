"""Ranked search: the best documents for each of a set of questions, in place and without moving a text.

Terms are runs of ASCII letters and digits and of all characters beyond
ASCII; only A-Z are lower-cased.  A term adds its weight times its impact to a
document's score, all in whole numbers::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10^9 * tf div (1000 * tf + 8 * (25 + 75 * n * N div L))

with N documents that have a term, L terms in all of them and n in this one.

Each document folds the impacts of its terms into a sketch: a term belongs to
one of ``COORDINATES`` places by its hash, and a place keeps the largest impact.
One matrix product of sketches and questions gives an upper bound for each pair.
Documents are then scored exactly in falling order of their bounds, until no
bound reaches the last place of the question's list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.hashing import word_hashes, word_spans
from kindred.llm.texts import ALNUM_LOWER, as_bytes, slices

COORDINATES = 1024
SKETCHED_ROWS = 1024
QUESTION_BYTES = 4 << 20
QUESTIONS = 2048
FIRST_STEP = 16
NO_ID = np.iinfo(np.int64).max


def search(
    docs: DataFrame, questions: DataFrame, k: int = 10, *, id_col: str = "doc_id", text_col: str = "text",
    question_id: str = "item_id", question_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each question: ``question_id, rank, id_col, score``.

    Equal scores rank by ascending id (a whole number), a null id last.  Null
    and empty texts have no terms and are never found; repeated documents rank
    side by side.  Rows that share a question id are one question with the
    terms of all its different texts.  Questions are held in memory in blocks
    of a few megabytes; each block reads the documents twice.
    """
    asked = questions.select(F.col(question_id).alias("question"), F.col(question_text).alias("text")).dropna(subset=["text"]).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(size[0] // QUESTION_BYTES, size[1] // QUESTIONS) + 1
    block_of = F.pmod(F.xxhash64("question"), F.lit(blocks))
    read = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(read, asked.where(block_of == i), k) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("question").alias(question_id), "rank", F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score")


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text that each term stands in, and its hash."""
    buffer = b" ".join([*(t.translate(ALNUM_LOWER) for t in texts), b" " * 16])
    starts, lengths = word_spans(buffer)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(ends, starts, "right"), word_hashes(buffer, starts, lengths)


def _known_terms(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and ``text * len(vocabulary) + term`` in rising order with the times it occurs."""
    text, hashes = _terms(texts)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    pairs, times = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return np.bincount(text, minlength=len(texts)), pairs, times


def _count_corpus(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term of the vocabulary, documents that hold any term, and terms in all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, pairs, _ = _known_terms(as_bytes(part, "text"), vocabulary)
                total[:-2] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary) + 2, np.int64)
    total[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return total[:-2], int(total[-2]), int(total[-1])


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    schema = T.StructType([asked.schema["question"], T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    by_id = asked.toArrow().group_by("question").aggregate([("text", "list")])
    ids = by_id["question"].combine_chunks()
    question, hashes = _terms(["\n".join(texts).encode() for texts in by_id["text_list"].to_pylist()])
    vocabulary, term = np.unique(hashes, return_inverse=True)
    n_docs = 0
    if len(vocabulary):
        holding, n_docs, n_terms = _count_corpus(docs, vocabulary)
    if not n_docs:
        return asked.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    pairs, repeats = np.unique(question * len(vocabulary) + term, return_counts=True)
    asked_terms = np.split(pairs % len(vocabulary), np.searchsorted(pairs, np.arange(1, len(ids)) * len(vocabulary)))
    asked_weights = [weights[t] * n for t, n in zip(asked_terms, np.split(repeats, np.cumsum([len(t) for t in asked_terms])[:-1]))]
    coordinate = (vocabulary % np.uint64(COORDINATES)).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole numbers below 2^53, so the products of doubles are exact.
        asked_sketch = np.zeros((COORDINATES, len(ids)))
        for q, (terms, weight) in enumerate(zip(asked_terms, asked_weights)):
            np.add.at(asked_sketch[:, q], coordinate[terms], weight)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        least = np.ones(len(ids))
        for batch in batches:
            for part in slices(batch, "text"):
                part_ids = part.column("id").fill_null(NO_ID).to_numpy()
                for at in range(0, part.num_rows, SKETCHED_ROWS):
                    texts = as_bytes(part.slice(at, SKETCHED_ROWS), "text")
                    own_ids = part_ids[at : at + SKETCHED_ROWS]
                    lengths, found, times = _known_terms(texts, vocabulary)
                    if not len(found):
                        continue
                    damping = np.array([8 * (25 + 75 * n * n_docs // n_terms) for n in lengths.tolist()], np.int64)
                    text, term = np.divmod(found, len(vocabulary))
                    impact = 1_000_000_000 * times // (1000 * times + damping[text])
                    sketch = np.zeros((len(texts), COORDINATES))
                    np.maximum.at(sketch, (text, coordinate[term]), impact)
                    bounds = sketch @ asked_sketch
                    for q in np.flatnonzero((bounds >= least).any(0)):
                        falling, step, done = np.argsort(-bounds[:, q], kind="stable"), FIRST_STEP, 0
                        while done < len(falling) and bounds[falling[done], q] >= least[q]:
                            some = falling[done : done + step]
                            some = some[bounds[some, q] >= least[q]]
                            wanted = some[:, None] * len(vocabulary) + asked_terms[q]
                            place = np.minimum(np.searchsorted(found, wanted), len(found) - 1)
                            exact = (np.where(found[place] == wanted, impact[place], 0) * asked_weights[q]).sum(1)
                            scores = np.concatenate([best[q][0], exact[exact > 0]])
                            named = np.concatenate([best[q][1], own_ids[some[exact > 0]]])
                            order = np.lexsort((named, -scores))[:k]
                            best[q] = scores[order], named[order]
                            if len(order) == k:
                                least[q] = max(1, scores[order[-1]])
                            done, step = done + step, 2 * step
        of = np.repeat(np.arange(len(ids)), [len(s) for s, _ in best])
        named = np.concatenate([d for _, d in best])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(of)), pa.array(named, mask=named == NO_ID), pa.array(np.concatenate([s for s, _ in best]))],
            ["question", "id", "score"])

    place = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return docs.mapInArrow(score, schema).withColumn("rank", place).where(F.col("rank") <= k)
