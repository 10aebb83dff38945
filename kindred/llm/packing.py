"""Packing of tokenised documents into sequences of fixed length with a bounded number of open windows.

Every task keeps a few windows open.  A document goes into the window that it
fills best.  When it fits none, the fullest window takes as much of it as it
holds and is emitted, so no emitted window has padding.  What is left in the
last windows of all tasks is packed once more, by a number of tasks that grows
with it; each of those pads at most one sequence.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindred.llm.texts import as_bytes, slices
from kindred.settings import materialize

LENGTH = 2048
OPEN_WINDOWS = 16
#: Left-over windows that one task of the second pass packs, about.
MERGED_WINDOWS = 4096
#: Words whose tokens a worker remembers.
REMEMBERED = 300_000
MARKS = punctuation.encode()
#: Letters below this one have one form only, so lower-case words of them reach the tokenizer's model unchanged.
FIRST_OTHER_LETTER = "\u0250"
#: The model knows bytes as letters: those that Latin-1 prints stand for themselves, the others follow from U+0100 on.
UNPRINTED = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNPRINTED)}
PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, open boolean"


class Encoder:
    """Token ids of texts, exactly as the tokenizer gives them for the whole text.

    This tokenizer drops white space and never joins what it separates, so a
    text has the tokens of its words, and the tokens of a word are remembered.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}
        self.tails: dict[bytes, bytes] = {}
        self.end = np.array([end_id], np.uint32).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end id, as unsigned 32-bit numbers."""
        # marked tokens are written in lower case and would be found in a lowered text that has them in capitals
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        self.learn(set().union(*words).difference(self.known))
        out = [b"".join(map(self.known.__getitem__, w)) + self.end for w in words]
        if len(self.known) > REMEMBERED:  # the first ones seen are mostly the frequent ones
            self.known = dict(islice(self.known.items(), REMEMBERED * 2 // 3))
        return out

    def learn(self, new: set[bytes]) -> None:
        """Remember the tokens of new words; plain ones skip the steps that would leave them as they are."""
        rest = []
        for word in new:
            core = word.rstrip(MARKS)
            if not (core.isalpha() and core.islower() or is_plain(core.decode())):  # bytes know ASCII letters only
                rest.append(word)
                continue
            ids = self.known.get(core) or self.plain(core)
            self.known[word] = ids + self.marks(word[len(core) :]) if len(core) < len(word) else ids
        for i in range(0, len(rest), 10_000):
            part = rest[i : i + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(part, found))

    def plain(self, word: bytes) -> bytes:
        letters = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def marks(self, tail: bytes) -> bytes:
        if tail in self.tails:
            return self.tails[tail]
        ids = np.array(self.tokenizer.encode(tail.decode(), add_special_tokens=False).ids, np.uint32).tobytes()
        if len(tail) < 4:
            self.tails[tail] = ids
        return ids


def is_plain(word: str) -> bool:
    """Whether the tokenizer takes a word as it is, in one piece."""
    return word.isalpha() and word == word.lower() and max(word) < FIRST_OTHER_LETTER


@lru_cache(1)
def worker_encoder(tokenizer: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a worker, so that they share what it remembers."""
    return Encoder(tokenizer, end_id)


class Packer:
    """Open windows of one task.  A piece is ``(id, start, ids, doc_tokens)`` with ids as bytes, four for each token."""

    def __init__(self, length: int, windows: int):
        self.size = 4 * length
        self.windows: list[list[tuple]] = [[] for _ in range(windows)]
        self.room = [self.size] * windows

    def add(self, key: object, start: int, ids: bytes, total: int) -> Iterator[list[tuple]]:
        """Place the tokens; yields the windows that this fills."""
        while len(ids) >= self.size:
            yield [(key, start, ids[: self.size], total)]
            start, ids = start + self.size // 4, ids[self.size :]
        while ids:
            fits = [k for k, room in enumerate(self.room) if room >= len(ids)]
            k = min(fits or range(len(self.room)), key=self.room.__getitem__)
            taken = min(self.room[k], len(ids))
            self.windows[k].append((key, start, ids[:taken], total))
            self.room[k] -= taken
            start, ids = start + taken // 4, ids[taken:]
            if not self.room[k]:
                yield self.windows[k]
                self.windows[k], self.room[k] = [], self.size

    def finish(self) -> Iterator[list[tuple]]:
        """Join what is left; only the last window yielded may have room."""
        rest = [piece for window in self.windows for piece in window]
        joined = Packer(self.size // 4, 1)
        for piece in rest:
            yield from joined.add(*piece)
        if joined.windows[0]:
            yield joined.windows[0]


def _rows(windows: Iterable[list[tuple]], first: int, keys: pa.DataType, names: list[str], size: int, keep_ids: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the pieces in ``windows``, sequences numbered from ``first``."""
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out))
        kinds = [keys, *[pa.int64()] * 6, pa.binary(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    held = 0
    for n, window in enumerate(windows):
        is_open = not last and sum(len(p[2]) for p in window) < size
        offset = 0
        for key, start, ids, total in window:
            kept = ids if keep_ids or is_open else None
            out.append((key, start, len(ids) // 4, zlib.crc32(ids), total, first + n, offset, kept, is_open))
            offset += len(ids) // 4
            held += 64 + len(kept or b"")
        if held > 4 << 20:
            yield batch()
            out.clear()
            held = 0
    if out:
        yield batch()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
    length: int = LENGTH, open_windows: int = OPEN_WINDOWS, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its token ids.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers, or null
    without ``with_ids``.  Every token of every row, with ``end_id`` after the
    text, lies in exactly one piece.  A null or empty text has the end token
    only.  Repeated rows and null ids are packed like any other row.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    name = fields.columns[0]
    schema = fields.select(name, *(F.lit(None).cast(kind).alias(c) for c, kind in (x.split() for x in PIECE.split(", ")))).schema
    size = 4 * length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, keys = worker_encoder(tokenizer.value, end_id), Packer(length, open_windows), []

        def windows() -> Iterator[list[tuple]]:
            for batch in batches:
                keys[:] = [batch.column(0).type]
                for part in slices(batch, "text_"):
                    for key, ids in zip(part.column(0).to_pylist(), encoder.encode(as_bytes(part, "text_"))):
                        yield from packer.add(key, 0, ids, len(ids) // 4)
            yield from packer.finish()

        yield from _typed(windows(), keys, TaskContext.get().partitionId() << 32, False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, keys = Packer(length, open_windows), []

        def windows() -> Iterator[list[tuple]]:
            for batch in batches:
                keys[:] = [batch.column(0).type]
                for piece in zip(*(batch.column(c).to_pylist() for c in (0, "start", "ids", "doc_tokens"))):
                    yield from packer.add(*piece)
            yield from packer.finish()

        yield from _typed(windows(), keys, 1 << 62 | TaskContext.get().partitionId() << 32, True)

    def _typed(windows: Iterator[list[tuple]], keys: list, first: int, last: bool) -> Iterator[pa.RecordBatch]:
        head = next(windows, None)  # the type of the ids is known once the first window is there
        if head is not None:
            yield from _rows(_chain(head, windows), first, keys[0], schema.names, size, with_ids, last)

    pieces = materialize(fields.mapInArrow(pack, schema))
    left = pieces.where("open")
    tasks = (left.agg(F.sum("length")).first()[0] or 0) // (length * MERGED_WINDOWS) + 1
    merged = left.repartition(tasks, name, "start").sortWithinPartitions(name, "start", "ids_crc32").mapInArrow(merge, schema)
    return pieces.where("not open").union(merged if with_ids else merged.withColumn("ids", F.lit(None).cast("binary"))).drop("open")


def _chain(head: list[tuple], rest: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    yield head
    yield from rest
