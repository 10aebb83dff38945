"""Benchmark decontamination with suffix arrays over shards of the training text.

Every task turns the documents it reads into shards of bounded size, builds a
word-level suffix array of each shard and looks up every suffix of every
benchmark item by binary search.  Neighbouring hits on one diagonal are one
verbatim match, reported with its place and full length.  Documents never move:
the job has no shuffle.

Words of a shard that no benchmark item contains cannot be part of a match.
They end a suffix, and stretches too short for any match are left out of the
array, which keeps it small without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.texts import ALNUM_LOWER, as_bytes, ship, slices

#: Benchmark text held in memory at once; a larger benchmark takes more passes.
BLOCK_CHARS = 16 << 20
MATCHES = "array<struct<item_id:string,item_start:bigint,start:bigint,length:bigint>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(ALNUM_LOWER).split()


class BenchmarkIndex:
    """The items of one benchmark block as word numbers, ready to be looked up in shards."""

    def __init__(self, items: list[tuple[str | None, bytes]], min_words: int):
        self.vocabulary: dict[bytes, int] = {}
        tokens, need, item, offset = [], [], [], []
        self.ids = [i for i, _ in items]
        for n, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            window = min(min_words, len(ids))
            starts = len(ids) - window + 1 if ids else 0
            tokens += [*ids, -1]
            need += [window] * starts + [0] * (len(ids) - starts + 1)
            item += [n] * (len(ids) + 1)
            offset += range(len(ids) + 1)
        self.tokens, self.need = np.array(tokens, np.int64), np.array(need, np.int64)
        self.item, self.offset = np.array(item, np.int64), np.array(offset, np.int64)
        self.suffixes = np.flatnonzero(self.need)
        self.shortest = int(self.need[self.suffixes].min()) if len(self.suffixes) else 0
        self.longest = int(self.need.max()) if len(self.suffixes) else 0

    def shard(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, 0 for words no item has and between texts; where each text starts."""
        parts, starts, at = [], [], 0
        for text in texts:
            words = words_of(text)
            ids = np.zeros(len(words) + 1, np.int64)
            ids[:-1] = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
            parts.append(ids)
            starts.append(at)
            at += len(ids)
        return np.concatenate([*parts, np.zeros(2 * self.longest + 2, np.int64)]), np.array([*starts, at], np.int64)

    def matches(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of each match in the shard, its length, and the benchmark suffix it begins with."""
        none = (np.zeros(0, np.int64),) * 3
        if not self.longest:
            return none
        stretch = np.diff(np.flatnonzero(tokens == 0), prepend=-1)  # words up to and with each gap; the last token is one
        tokens = np.where(np.repeat(stretch > self.shortest, stretch), tokens, 0)
        array = self.suffix_array(tokens)
        if not len(array):
            return none
        lo = np.zeros(len(self.suffixes), np.int64)
        hi = np.full(len(self.suffixes), len(array))
        need = self.need[self.suffixes]
        for depth in range(self.longest):
            live = np.flatnonzero((need > depth) & (lo < hi))
            word = self.tokens[self.suffixes[live] + depth]
            column = tokens[array + depth]
            lo[live], hi[live] = bound(column, lo[live], hi[live], word), bound(column, lo[live], hi[live], word + 1)
        counts = np.maximum(hi - lo, 0)
        suffix = np.repeat(self.suffixes, counts)
        place = array[np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        order = np.lexsort((suffix, place - suffix))
        suffix, place = suffix[order], place[order]
        item = self.item[suffix]
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(place) != 1) | (np.diff(suffix) != 1) | (np.diff(item) != 0)
        heads = np.flatnonzero(first)
        run = np.diff(np.append(heads, len(place)))
        return place[heads], run - 1 + self.need[suffix[heads]], suffix[heads]

    def suffix_array(self, tokens: np.ndarray) -> np.ndarray:
        """Positions of known words in the order of the words that follow, as deep as the longest window, by prefix doubling."""
        at = np.flatnonzero(tokens)
        if not len(at):
            return at
        rank, depth, distinct = tokens.copy(), 1, 0
        while depth < self.longest and distinct < len(at):
            follow = np.where(at + depth < len(rank), at + depth, len(rank) - 1)
            values, inverse = np.unique(rank[at] * (int(rank.max()) + 1) + rank[follow], return_inverse=True)
            rank[at] = inverse + 1
            depth, distinct = 2 * depth, len(values)
        return at[np.argsort(rank[at], kind="stable")]


def bound(column: np.ndarray, lo: np.ndarray, hi: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each interval of the suffix array, the first place whose word is not below ``word``."""
    lo, hi = lo.copy(), hi.copy()
    while len(open_ := np.flatnonzero(lo < hi)):
        mid = (lo[open_] + hi[open_]) // 2
        below = column[mid] < word[open_]
        lo[open_] = np.where(below, mid + 1, lo[open_])
        hi[open_] = np.where(below, hi[open_], mid)
    return lo


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_words: int) -> Iterator:
    """Broadcast indexes over the benchmark, each over at most about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(item_col).cast("string").alias("i"), F.col(text_col).alias("t")).where("t is not null")
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k).toArrow()
        found = sorted(zip(rows["i"].to_pylist(), (t.encode() for t in rows["t"].to_pylist())), key=lambda r: (r[0] is None, r))
        yield ship(benchmark, BenchmarkIndex(found, min_words))


def find_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_words: int = 10,
) -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside a match) and all matches.

    A match is a stretch of at least ``min_words`` words that the document
    shares with an item, or a whole item that is shorter.  A null text has no
    words, a null item id is kept as null, repeated rows stay repeated, and an
    empty benchmark matches nothing.  Other columns of either table are ignored.
    """
    out = docs.select(F.col(id_col), F.col(text_col).alias("text_"), F.lit(0).cast("bigint").alias("n_words"), F.expr(f"cast(array() as {MATCHES})").alias("matches"))
    blocks = list(_blocks(benchmark, item_col, item_text_col, min_words))
    for k, index in enumerate(blocks):
        last = k == len(blocks) - 1

        def search(batches: Iterator[pa.RecordBatch], index=index, last=last) -> Iterator[pa.RecordBatch]:
            own = index()
            for batch in batches:
                for part in slices(batch, "text_"):
                    n_words, found = match_texts(own, as_bytes(part, "text_"))
                    old = part.column("matches").to_pylist()
                    both = [a + b if a else b for a, b in zip(old, found)]
                    text = pa.nulls(part.num_rows, part.column("text_").type) if last else part.column("text_")
                    yield pa.RecordBatch.from_arrays([part.column(0), text, pa.array(n_words, pa.int64()), pa.array(both, MATCH_TYPE)], names=part.schema.names)

        out = out.mapInArrow(search, out.schema)
    covered = """aggregate(array_sort(transform(matches, m -> struct(m.start as a, m.start + m.length as b))),
        struct(0L as n, 0L as upto),
        (s, m) -> struct(s.n + greatest(m.b - greatest(m.a, s.upto), 0L) as n, greatest(s.upto, m.b) as upto), s -> s.n)"""
    return out.select(out.columns[0], "n_words", F.expr(covered).alias("n_hit"), "matches")


def match_texts(index: BenchmarkIndex, texts: list[bytes]) -> tuple[list[int], list[list[dict]]]:
    """Word count and matches of each text of one shard."""
    tokens, starts = index.shard(texts)
    place, length, suffix = index.matches(tokens)
    found: list[list[dict]] = [[] for _ in texts]
    doc = np.searchsorted(starts, place, "right") - 1
    for d, p, n, s in zip(doc.tolist(), (place - starts[doc]).tolist(), length.tolist(), suffix.tolist()):
        found[d].append({"item_id": index.ids[index.item[s]], "item_start": int(index.offset[s]), "start": p, "length": n})
    return (np.diff(starts) - 1).tolist(), found


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_words: int = 10,
) -> DataFrame:
    """The documents that share no match with the benchmark, with all their columns; texts as in ``find_matches``."""
    for index in _blocks(benchmark, item_col, item_text_col, min_words):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own = index()
            for batch in batches:
                for part in slices(batch, text_col):
                    _, found = match_texts(own, as_bytes(part, text_col))
                    yield part.filter(pa.array([not m for m in found], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
