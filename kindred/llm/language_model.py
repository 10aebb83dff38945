"""Language-model scores of texts: a log-bilinear model over kinds of words, and exact word counts within a kind.

Every word has a kind.  Frequent words are a kind each, more of them the larger
the vocabulary is; the others share kinds by their last letters.  The model predicts the kind of a word from the word
before it: the score of a pair is the product of the embedding of the word
before, a matrix and the embedding of the next, plus a bias.  It is trained with
noise-contrastive estimation on the pairs counted over all training texts, for
longer the more different pairs there are, and then normalised for every kind.
Within its kind, a word has the probability that its count gives it.

The counts of all words are a table.  Only the most frequent ones go to every
task; the others are joined to the texts that have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.calibration import sigmoid
from kindred.llm.hashing import MIX, eight_bytes, low_bytes, word_hashes, word_spans
from kindred.llm.texts import as_bytes, ship, slices
from kindred.settings import materialize

#: Kinds by last letters, and the least number of words with a kind of their own.
SHARED_KINDS, OWN_KINDS = 623, 400
#: Words whose counts go to every task.
FREQUENT = 200_000
DIMENSIONS, NOISE, BATCH = 32, 256, 1024
#: Training steps at least, and how often each different pair is drawn on average in the steps added to them.
STEPS, PASSES = 2000, 2
#: Texts in lower case (A-Z only) with one kind of blank.
BLANK_LOWER = bytes(32 if c in b" \t\n\r\x0b\x0c" else c + 32 if 65 <= c <= 90 else c for c in range(256))
END = 0  # hash and kind of what ends a text


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, kind by last letters, and text of every token; an end follows the words of each text."""
    buffer = b" ".join([*(t.translate(BLANK_LOWER) for t in texts), b" " * 16])
    starts, lengths = word_spans(buffer)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    tail = eight_bytes(buffer)[starts + np.maximum(lengths - 3, 0)] & low_bytes(np.minimum(lengths, 3))
    kinds = np.uint64(1) + (tail * MIX >> np.uint64(32)) % np.uint64(SHARED_KINDS)
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    # Hashes take the bytes after a word's end for zeros, so words that end in zeros differ by their length alone.
    hashes = word_hashes(buffer, starts, lengths) + lengths.astype(np.uint64) * MIX
    return (np.insert(hashes.view(np.int64), ends, END), np.insert(kinds.astype(np.int64), ends, END),
            np.insert(owner, ends, np.arange(len(texts))))


@dataclass
class LanguageModel:
    counts: DataFrame  # word, n: of words that are not frequent
    words: np.ndarray  # hashes of the frequent words, ascending
    times: np.ndarray
    own_kinds: np.ndarray  # kind of each frequent word, 0 if by its last letters
    tokens: int = 0
    distinct: int = 0
    before: np.ndarray | None = None  # a row for each kind; its product with a row of ``after`` is the log10 probability of that kind next
    after: np.ndarray | None = None
    sizes: np.ndarray | None = None  # log10 of what the counts of a kind are divided by

    @property
    def pairs(self) -> np.ndarray:
        """Log10 probability of each kind after each kind."""
        return self.before @ self.after.T

    def follow(self, kinds: np.ndarray) -> np.ndarray:
        """Log10 probability of each of the kinds after the one before it; the first follows an end."""
        last, out = np.append(END, kinds[:-1]), np.empty(len(kinds))
        for i in range(0, len(kinds), 16_384):
            part = slice(i, i + 16_384)
            out[part] = np.einsum("ij,ij->i", self.before[last[part]], self.after[kinds[part]])
        return out

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash among the frequent words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def kinds(self, hashes: np.ndarray, kinds: np.ndarray, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return kinds
        own = np.where(known, self.own_kinds[at], 0)
        return np.where(own > 0, own, kinds)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, kind, n)`` of every distinct token of ``texts.text_``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                hashes, kinds, _ = tokens_of(as_bytes(part, "text_"))
                words, first, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(kinds[first]), pa.array(times)], names=["word", "kind", "n"])

    return texts.mapInArrow(count, "word bigint, kind bigint, n bigint").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def own_kinds(distinct: int) -> int:
    """How many words have a kind of their own; pairs of them grow in proportion to the vocabulary."""
    return max(OWN_KINDS, 2 * math.isqrt(distinct))


def learn(docs: DataFrame, text_col: str = "text", seed: int = 3) -> LanguageModel:
    """Learn from all rows of ``docs``.  A null text counts as empty; without rows every token is unknown."""
    texts = docs.select(F.col(text_col).alias("text_"))
    counts = materialize(count_words(texts))
    # the frequent words: all above the lowest count that leaves few enough
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, total = 1 << 62, 0
    for step in steps:
        total += step["words"]
        if total > FREQUENT:
            break
        least = step["least"]
    frequent = counts.where(F.col("n") >= least).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    kinds = counts.groupBy("kind").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    named = np.flatnonzero(frequent["word"].to_numpy() != END)[: own_kinds(int(kinds["words"].sum()))]
    sizes = np.zeros((2, 1 + SHARED_KINDS + len(named)))
    sizes[:, kinds["kind"].to_numpy(np.int64)] = kinds[["n", "words"]].to_numpy(float).T
    own = np.zeros(len(frequent), np.int64)
    own[named] = SHARED_KINDS + 1 + np.arange(len(named))
    times = frequent["n"].to_numpy(np.int64)
    for i in named:
        sizes[:, frequent["kind"].iat[i]] -= times[i], 1
        sizes[:, own[i]] += times[i], 1
    order = np.argsort(frequent["word"].to_numpy(np.int64))
    model = LanguageModel(
        counts.where(F.col("n") < least).select("word", "n"), frequent["word"].to_numpy(np.int64)[order], times[order], own[order],
        int(kinds["n"].sum()), int(kinds["words"].sum()))
    model.sizes = np.log10(sizes.sum(0) + 1)
    model.before, model.after = train(*count_pairs(texts, model, sizes.shape[1]), sizes.shape[1], seed)
    return model


def count_pairs(texts: DataFrame, model: LanguageModel, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of kinds that follow each other and how often, over all texts; a text begins after an end."""
    shipped = ship(texts, LanguageModel(None, model.words, model.times, model.own_kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped()
        for batch in batches:
            for part in slices(batch, "text_"):
                hashes, kinds, _ = tokens_of(as_bytes(part, "text_"))
                kinds = own.kinds(hashes, kinds, *own.look_up(hashes))
                pairs, times = np.unique(np.append(END, kinds[:-1]) * size + kinds, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])

    found = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    return *np.divmod(found["pair"].to_numpy(), size), found["n"].to_numpy()


def train(before: np.ndarray, after: np.ndarray, times: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``LanguageModel.before`` and ``after``, by noise-contrastive estimation with noise shared in a batch."""
    draw = np.random.default_rng(seed)
    noise = (np.bincount(after, times, size) + 0.5) / (times.sum() + 0.5 * size)
    bias = np.log(noise)
    left, right = draw.normal(0, 0.1, (2, size, DIMENSIONS))
    middle = np.eye(DIMENSIONS)
    if len(before):
        share = np.cumsum(times)
        slopes = [np.full(p.shape, 1e-3) for p in (left, right, middle, bias)]
        offset, reach = np.log(NOISE * noise), np.cumsum(noise)
        for _ in range(STEPS + PASSES * len(before) // BATCH):
            drawn = np.searchsorted(share, draw.random(BATCH) * share[-1], "right")
            a, b = before[drawn], after[drawn]
            others = np.searchsorted(reach, draw.random(NOISE) * 0.999999)
            given = left[a] @ middle
            good = sigmoid((given * right[b]).sum(1) + bias[b] - offset[b]) - 1
            bad = sigmoid(given @ right[others].T + bias[others] - offset[others])
            change = good[:, None] * right[b] + bad @ right[others]
            # only the rows of the kinds drawn change
            rows, at = np.unique(a, return_inverse=True)
            nexts, to = np.unique(np.append(b, others), return_inverse=True)
            grads = [np.zeros((len(rows), DIMENSIONS)), np.zeros((len(nexts), DIMENSIONS)), left[a].T @ change,
                     np.bincount(to, np.append(good, bad.sum(0)), len(nexts))]
            np.add.at(grads[0], at, change @ middle.T)
            np.add.at(grads[1], to, np.concatenate([good[:, None] * given, bad.T @ given]))
            for value, grad, slope, own in zip((left, right, middle, bias), grads, slopes, (rows, nexts, slice(None), nexts)):
                slope[own] += (grad / BATCH) ** 2
                value[own] -= 0.1 * grad / BATCH / np.sqrt(slope[own])
    given, total = left @ middle, np.empty(size)
    for i in range(0, size, 256):
        scores = given[i : i + 256] @ right.T + bias
        top = scores.max(1)
        total[i : i + 256] = top + np.log(np.exp(scores - top[:, None]).sum(1))
    one = np.ones(size)
    return (np.column_stack([given, one, -total]) / np.log(10)).astype(np.float32), np.column_stack([right, bias, one]).astype(np.float32)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: n_tokens, n_known, base_score (single words, add-one) and score, both log10 probabilities.

    A null or empty text has its end only.  Rows that repeat an id are scored
    together, as several texts; rows without an id are as well.
    """
    shipped = ship(
        docs, LanguageModel(None, model.words, model.times, model.own_kinds, before=model.before, after=model.after, sizes=model.sizes))
    fields = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text_"))
    kind = fields.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped()
        names = ["id", "word", "times", "tokens", "known", "logs", "model"]
        for batch in batches:
            for part in slices(batch, "text_"):
                hashes, kinds, text = tokens_of(as_bytes(part, "text_"))
                at, known = own.look_up(hashes)
                kinds = own.kinds(hashes, kinds, at, known)
                n = part.num_rows
                logs = np.log10(own.times[at] + 1.0) * known if len(own.words) else np.zeros(len(hashes))
                said = own.follow(kinds) - own.sizes[kinds]
                # the text's own sums travel under a hash of their own, away from each other, and count no word
                spread = ((np.arange(n, dtype=np.uint64) + np.uint64(len(hashes))) * MIX).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(spread), pa.array(np.zeros(n, np.int64)), pa.array(np.bincount(text, minlength=n)),
                    pa.array(np.bincount(text, known, n).astype(np.int64)), pa.array(np.bincount(text, logs, n)), pa.array(np.bincount(text, said, n))], names=names)
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((hashes[rare], text[rare]))]
                first = np.flatnonzero((np.diff(text[rare], prepend=-1) != 0) | (np.diff(hashes[rare], prepend=0) != 0))
                times = np.diff(np.append(first, len(rare)))
                rare, m = rare[first], len(first)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text[rare])), pa.array(hashes[rare]), pa.array(times.astype(np.int64)),
                    *(pa.nulls(m, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=names)

    found = fields.mapInArrow(score, f"id {kind}, word bigint, times bigint, tokens bigint, known bigint, logs double, model double")
    joined = found.join(model.counts, "word", "left")
    sums = joined.groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), (F.sum("known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("logs") + F.sum(F.when(F.col("n").isNotNull(), F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0))).alias("logs"), F.sum("model").alias("model"))
    unit = float(np.log10(model.tokens + model.distinct + 1))
    return sums.select(F.col("id").alias(id_col), "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * unit).alias("base_score"), (F.col("logs") + F.col("model")).alias("score"))
