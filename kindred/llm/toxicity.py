"""Toxicity: a small convolutional classifier over hashed word embeddings, trained in NumPy.

Words become sums of hashed embeddings, filters one, two and three words wide
run over the whole text, each filter keeps its strongest answer (max pooling),
and a logistic layer joins them.  The first embedding dimension starts from how
much more often a row occurs in toxic texts.  Part of the labelled rows is set
aside to calibrate the score and to choose a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.calibration import platt_scaling, sigmoid
from kindred.llm.hashing import word_features
from kindred.llm.texts import as_bytes, ship, slices

TABLE_BITS = 19
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 8
#: Labelled rows used for training, at most and about half of them toxic.
MAX_TRAINING_ROWS = 12_000
#: A language needs so many toxic rows set aside for a threshold of its own.
LANGUAGE_ROWS = 25
PAD = max(WIDTHS)


@dataclass
class ToxicityModel:
    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def layout(self, rows: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Embedded words with empty places after each text, and where each text starts."""
        words = np.zeros((len(rows) + PAD * n, DIMENSIONS), np.float32)
        embedded = self.table[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            embedded += self.table[rows[:, k]]
        words[np.arange(len(rows)) + PAD * text] = embedded
        starts = np.searchsorted(text, np.arange(n)) + PAD * np.arange(n)
        return words, starts

    def answers(self, words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """What each filter says at each place; never the strongest where it would reach into the next text."""
        ends, out = np.append(starts[1:], len(words)), []
        for width, own in zip(WIDTHS, self.filters):
            said = words @ own[0]
            for k in range(1, width):
                said[:-k] += words[k:] @ own[k]
            for k in range(1, width):
                said[ends - k] = -np.inf
            out.append(said)
        return out

    def logits(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        words, starts = self.layout(*word_features(texts, TABLE_BITS), len(texts))
        pooled = np.concatenate([np.maximum.reduceat(a, starts) for a in self.answers(words, starts)], 1)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Calibrated probability that each text is toxic."""
        return sigmoid(self.scale * self.logits(texts) + self.shift)


def train(texts: list[bytes], toxic: np.ndarray, languages: list[str | None], epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts.

    With labels of one kind only, every score is near the share of toxic rows
    and no text reaches the threshold; without any labels the score is 0.25.
    """
    draw = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    model = ToxicityModel(
        np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32),
        [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(size, np.float32), np.full(size, 0.3, np.float32), 0.0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 2)
    if not 0 < toxic.sum() < len(toxic):
        model.offset, model.threshold = float(np.log(share / (1 - share))), np.inf
        return model
    aside = draw.random(len(texts)) < 0.25
    own = np.flatnonzero(~aside)
    features = [word_features([texts[i]], TABLE_BITS)[0] for i in own]
    wanted = toxic[own].astype(np.float32)
    counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for rows, y in zip(features, wanted):
        counts[int(y), np.unique(rows)] += 1
    rates = wanted.mean()
    prior = 5.0
    ratio = np.log((counts[1] + prior * rates) / (counts.sum(0) + prior) / rates) - np.log((counts[0] + prior * (1 - rates)) / (counts.sum(0) + prior) / (1 - rates))
    model.table[:] = draw.normal(0, 0.01, model.table.shape)
    model.table[:, 0] = np.where(counts.sum(0) > 0, 0.2 * ratio, 0)
    for own_filter in model.filters:
        own_filter[:, 0] = np.abs(own_filter[:, 0]) + 0.3
    model.bias -= 1.0
    model.offset = -2.0
    for epoch in range(epochs):
        order = draw.permutation(len(own))
        for i in range(0, len(order), 32):
            step(model, [features[j] for j in order[i : i + 32]], wanted[order[i : i + 32]], 0.1 / (1 + epoch))
    calibrate(model, [texts[i] for i in np.flatnonzero(aside)], toxic[aside], [languages[i] for i in np.flatnonzero(aside)])
    return model


def step(model: ToxicityModel, features: list[np.ndarray], wanted: np.ndarray, rate: float) -> None:
    """One gradient step; only the places that won the pooling get a gradient."""
    n = len(features)
    rows = np.concatenate(features)
    text = np.repeat(np.arange(n), [len(f) for f in features])
    words, starts = model.layout(rows, text, n)
    ends = np.append(starts[1:], len(words))
    answers = model.answers(words, starts)
    best = np.concatenate([np.array([a[s:e].argmax(0) + s for s, e in zip(starts, ends)]) for a in answers], 1)
    pooled = np.concatenate([np.take_along_axis(a, best[:, k * FILTERS : (k + 1) * FILTERS], 0) for k, a in enumerate(answers)], 1) + model.bias
    active = np.maximum(pooled, 0)
    error = (sigmoid(active @ model.weights + model.offset) - wanted) / n
    back = np.outer(error, model.weights) * (pooled > 0)
    model.weights -= rate * (active.T @ error)
    model.offset -= rate * float(error.sum())
    model.bias -= rate * back.sum(0)
    origin = np.full(len(words), -1)
    origin[np.arange(len(rows)) + PAD * text] = np.arange(len(rows))
    for k, width in enumerate(WIDTHS):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        for j in range(width):
            at = np.minimum(best[:, part] + j, len(words) - 1)
            given = back[:, part]
            change = given[:, :, None] * model.filters[k][j].T[None]
            model.filters[k][j] -= rate * np.einsum("nfd,nf->df", words[at], given)
            source = origin[at].ravel()
            moved = (source >= 0) & (given.ravel() != 0)
            for column in rows[source[moved]].T:
                np.add.at(model.table, column, -rate * change.reshape(-1, DIMENSIONS)[moved])


def calibrate(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray, languages: list[str | None]) -> None:
    """Platt scaling on rows set aside, then the threshold of best F1 for each language that has enough of them."""
    if not 0 < toxic.sum() < len(toxic):
        return
    raw = np.concatenate([model.logits(texts[i : i + 256]) for i in range(0, len(texts), 256)])
    model.scale, model.shift = platt_scaling(raw, toxic)
    scores = sigmoid(model.scale * raw + model.shift)
    of = np.array([x or "" for x in languages])
    for language in {x for x in languages if x}:
        mine = of == language
        if toxic[mine].sum() >= LANGUAGE_ROWS:
            model.thresholds[language] = best_threshold(scores[mine], toxic[mine])


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The middle between neighbouring scores with the best F1; of equally good ones, the one nearest 0.5."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    cuts = (scores[order] + np.append(scores[order][1:], 0)) / 2
    good = cuts[f1 >= f1.max() - 1e-9]
    return float(np.clip(good[np.abs(good - 0.5).argmin()], 0.05, 0.95))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", lang_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks, on at most about ``max_rows`` of them chosen by a hash of their id."""
    marked = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label_")).where(F.col("label_").isin(0, 1))
    counts = {r["label_"]: r["count"] for r in marked.groupBy("label_").count().collect()}
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    drawn = marked.where(chance < F.when(F.col("label_") == 1, max_rows / 2 / max(counts.get(1, 0), 1)).otherwise(max_rows / 2 / max(counts.get(0, 0), 1)))
    fields = docs.select(id_col, F.col(text_col).alias("text_"), F.col(lang_col).alias("lang_"))
    rows = fields.join(F.broadcast(drawn), id_col).where("text_ is not null").select(id_col, "text_", "lang_", "label_").toArrow().sort_by(id_col)
    return train([t.encode() for t in rows["text_"].to_pylist()], rows["label_"].to_numpy(), rows["lang_"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, from the whole text alone; null and empty texts get the score of no evidence."""
    shipped = ship(docs, model)
    fields = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    schema = fields.select(fields.columns[0], F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped()
        for batch in batches:
            for part in slices(batch, "text_", 1 << 20):
                found = own.scores(as_bytes(part, "text_"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], names=schema.names)

    return fields.mapInArrow(score, schema)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows that score below the threshold of their language, with all their columns.

    A null or rare language has the common threshold.
    """
    shipped = ship(docs, model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped()
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                limits = [own.thresholds.get(x, own.threshold) for x in part.column(lang_col).to_pylist()]
                yield part.filter(pa.array(own.scores(as_bytes(part, text_col)) < np.array(limits)))

    return docs.mapInArrow(clean, docs.schema)
