"""Text quality: exact counts of each text and a logistic regression over hashed words and characters.

The features of a text are the shares of its hashed words and of its hashed
runs of three bytes.  The model is trained on labelled rows, scaled to
probabilities on rows set aside, and applied to Arrow batches with a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.calibration import platt_scaling, sigmoid
from kindred.llm.hashing import MIX, eight_bytes, word_hashes, word_spans
from kindred.llm.texts import as_bytes, ship, slices

#: Words have the lower half of the weights, characters the upper half.
HALF_BITS = 16
#: Labelled rows used for training, at most and about half of them of each kind.
MAX_TRAINING_ROWS = 6_000
THRESHOLD = 0.5
MIN_WORDS, MAX_REPEATED_SHARE = 50, 50
SYMBOLS = b"#*$%&|<>"
BLANK_TO_SPACE = bytes(32 if c in b" \t\n\r\x0b\x0c" else c for c in range(256))
NOT_COUNTED = bytes([*b" \t\n\r\x0b\x0c", *range(0x80, 0xC0)])  # white space, and all but the first byte of a character
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and words in three-word windows that recur."""
    words = text.split()
    lines, earlier, repeated_lines = text.split(b"\n"), set(), 0
    for line in lines:
        if line in earlier:
            repeated_lines += bool(line.strip())
        else:
            earlier.add(line)
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines, repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all words and the text of each; the same for all characters."""
    down = np.uint64(64 - HALF_BITS)
    buffer = (b" " * 8).join([*(t.translate(BLANK_TO_SPACE) for t in texts), b" " * 16])
    ends = np.cumsum([len(t) + 8 for t in texts])
    starts, lengths = word_spans(buffer)
    hashes = word_hashes(buffer, starts, lengths)
    words, text = (hashes * MIX >> down).astype(np.int32), np.searchsorted(ends, starts, "right")
    words[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] = 0  # any word said twice in a row
    runs = eight_bytes(buffer)[: ends[-1]] & np.uint64(0xFFFFFF)
    runs[ends - 1] = runs[ends - 2] = 0x202020  # where the next text comes into view, spaces go on
    characters = (runs * MIX >> down).astype(np.int32) + (1 << HALF_BITS)
    return words, text, characters, np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        out = np.full(len(texts), self.offset)
        for numbers, owner in zip(*[iter(features(texts))] * 2):
            total = np.bincount(owner, self.weights[numbers], len(texts))
            out += total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Calibrated probability that each text is of good quality."""
        return sigmoid(self.scale * self.logits(texts) + self.shift)


def train(texts: list[bytes], good: np.ndarray, rounds: int = 120, seed: int = 5) -> QualityModel:
    """Fit on labelled texts by Adam over all of them.  With labels of one kind only, every score is near their share."""
    model = QualityModel(np.zeros(2 << HALF_BITS, np.float32))
    share = (good.sum() + 0.5) / (len(good) + 1)
    model.offset = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return model
    aside = np.random.default_rng(seed).random(len(texts)) < 0.2
    own = np.flatnonzero(~aside)
    numbers, values, rows = [], [], []
    for row, i in enumerate(own):
        for found in features([texts[i]])[::2]:
            unique, times = np.unique(found, return_counts=True)
            numbers.append(unique.astype(np.int32))
            values.append((times / max(len(found), 1)).astype(np.float32))
            rows.append(np.full(len(unique), row, np.int32))
    number, value, row = map(np.concatenate, (numbers, values, rows))
    wanted = good[own].astype(np.float32)
    # shares of single features are small, so each is trained in units of its typical size
    unit = np.sqrt(np.bincount(number, value * value, len(model.weights)) / len(own)) + 1e-4
    value = (value / unit[number]).astype(np.float32)
    weights, mean, square = np.zeros((3, len(unit)))
    offset = model.offset
    for t in range(1, rounds + 1):
        error = (sigmoid(np.bincount(row, weights[number] * value, len(own)) + offset) - wanted) / len(own)
        slope = np.bincount(number, error[row] * value, len(unit)) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= 0.02 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-5)
        offset -= float(error.sum())
    model.weights, model.offset = (weights / unit).astype(np.float32), offset
    if 0 < good[aside].sum() < aside.sum():
        model.scale, model.shift = platt_scaling(model.logits([texts[i] for i in np.flatnonzero(aside)]), good[aside])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on the documents that ``labels`` marks, on at most about ``max_rows`` of them chosen by a hash of their id."""
    marked = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label_")).where(F.col("label_").isin(0, 1))
    counts = {r["label_"]: r["count"] for r in marked.groupBy("label_").count().collect()}
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("label_") == 1, max_rows / 2 / max(counts.get(1, 0), 1)).otherwise(max_rows / 2 / max(counts.get(0, 0), 1))
    fields = docs.select(id_col, F.col(text_col).alias("text_")).where("text_ is not null")
    rows = fields.join(F.broadcast(marked.where(chance < share)), id_col).select(id_col, "text_", "label_").toArrow().sort_by(id_col)
    good = rows["label_"].to_numpy()
    model = train([t.encode() for t in rows["text_"].to_pylist()], good)
    if 0 < good.sum() < len(good):  # from the drawn share of good rows to that of all labelled rows
        model.shift += float(np.log(counts[1] / counts[0]) - np.log(good.sum() / (len(good) - good.sum())))
    return model


def judge_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict of every row.

    ``base_failed`` marks texts with too few words or too many repeated ones;
    ``kept`` needs a score of ``threshold`` besides.  A null text counts as
    empty.  Repeated rows and null ids are judged like any other row.
    """
    shipped = ship(docs, model)
    fields = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    schema = fields.select(fields.columns[0], *(F.lit(None).cast("bigint").alias(c) for c in COUNTS), F.lit(0.0).alias("score")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped()
        for batch in batches:
            for part in slices(batch, "text_", 1 << 20):
                texts = as_bytes(part, "text_")
                counts = [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts))]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(own.scores(texts), pa.float64())], names=schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    out = fields.mapInArrow(judge, schema).withColumn("base_failed", failed)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
