"""Repeated passages found through content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines says where a chunk ends,
so the same lines form the same chunks wherever they stand in a text.  A line
of ``LONG_LINE`` words or more is a passage by itself and a chunk of its own.
A passage of few lines may hold no whole chunk, so the shortest run of lines
with ``MIN_WORDS`` words is looked up from every line too.  Chunks and runs that
several places share are compared by their bytes, longer ones by a digest of
256 bits; all but the first place lose them.  The removal of a passage reaches
out to the neighbouring lines that are repeated themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.texts import as_bytes, free_name, join_stored, slices
from kindred.settings import materialize

#: One boundary in so many places, on average.
DIVISOR = 3
LONG_LINE = 40
#: Neighbouring repeated lines are removed if they have so many words together.
MIN_WORDS = 40
#: Added to the number of a line, and to that of the line a run begins with, to tell them from the number of a chunk.
LINE, RUN = 1 << 30, 1 << 29
#: Longer contents are compared by a digest of so many bytes.
DIGEST = 32


def chunk_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """The chunks of a text and how many words each has; joined by line ends they are the text."""
    chunks, sizes, lines, words, before = [], [], [], 0, 0

    def close() -> None:
        if lines:
            chunks.append(b"\n".join(lines))
            sizes.append(words)
            lines.clear()

    for line in text.split(b"\n"):
        own, n = xxhash.xxh64_intdigest(line), len(line.split())
        if n >= LONG_LINE:
            close()
            chunks.append(line)
            sizes.append(n)
            words = before = 0
            continue
        lines.append(line)
        words += n
        rolled = (before * 31 + own) & 0xFFFFFFFFFFFFFFFF
        before = own
        if (rolled >> 17) % DIVISOR == 0:
            close()
            words = 0
    close()
    return chunks, sizes


def runs_of(lines: list[bytes]) -> dict[int, np.ndarray]:
    """By first line, the lines of the shortest run from there that has ``MIN_WORDS`` words; lines without words are passed over.

    Runs that reach a long line are left out, since that line is a chunk.
    """
    sizes = np.array([len(x.split()) for x in lines])
    worded = np.flatnonzero(sizes)
    sizes = sizes[worded]
    total = np.cumsum(sizes)
    last = np.searchsorted(total, total - sizes + MIN_WORDS)
    return {int(worded[i]): worded[i : j + 1] for i, j in enumerate(last.tolist()) if j < len(worded) and sizes[j] < LONG_LINE}


def parts_of(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Place, hash and bytes of every chunk, run and line with words; each of the three has hashes of its own."""
    lines = text.split(b"\n")
    for i, chunk in enumerate(chunk_lines(text)[0]):
        yield i, xxhash.xxh64_intdigest(chunk), chunk
    for i, line in enumerate(lines):
        if line.strip():
            yield LINE + i, xxhash.xxh64_intdigest(line, 1), line
    for i, run in runs_of(lines).items():
        joined = b"\n".join([lines[k] for k in run])
        yield RUN + i, xxhash.xxh64_intdigest(joined, 2), joined


def drop_repeats(text: bytes, repeated: list[int]) -> bytes:
    """``text`` without the repeated lines in and around repeated chunks and runs, where they have ``MIN_WORDS`` words or more."""
    lines = text.split(b"\n")
    sizes = np.array([len(x.split()) for x in lines])
    ends = np.cumsum([c.count(b"\n") + 1 for c in chunk_lines(text)[0]])
    core, gone, runs = np.zeros(len(lines), bool), sizes == 0, runs_of(lines)
    for place in repeated:
        if place >= LINE:
            gone[place - LINE : place - LINE + 1] = True
        elif place >= RUN:
            core[runs.get(place - RUN, [])] = True
        elif place < len(ends):
            core[ends[place - 1] if place else 0 : ends[place]] = True
    gone |= core
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if not core[a:b].any() or sizes[a:b].sum() < MIN_WORDS:
            gone[a:b] = False
    return b"\n".join(x for x, out in zip(lines, gone) if not out) if gone.any() else text


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, chunk)`` for each chunk, run or line whose bytes stand earlier too; earlier means a smaller id, then place.

    Rows that repeat an id count as one document; rows without an id are left out.
    """
    fields = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text_")).where("id is not null")
    kind = fields.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                found = [[p[:2] for p in parts_of(t)] if t else [] for t in as_bytes(part, "text_")]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
                places = pa.array([p[0] for own in found for p in own], pa.int32())
                hashes = np.array([p[1] for own in found for p in own], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), places, pa.array(hashes)], names=["id", "chunk", "hash"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                hashes, own = [], []
                for text, marks in zip(as_bytes(part, "text_"), part.column("marks").to_pylist()):
                    wanted = set(marks)
                    for place, found, content in parts_of(text):
                        if place in wanted:
                            hashes.append(found)
                            own.append(content if len(content) <= DIGEST else blake2b(content, digest_size=DIGEST).digest())
                numbers = pa.array(np.array(hashes, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([numbers, pa.array(own, pa.binary())], names=["hash", "bytes"])

    chunks = materialize(fields.mapInArrow(hashed, f"id {kind}, chunk int, hash bigint"))
    place = F.struct("id", "chunk")
    shared = chunks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    places = materialize(chunks.join(shared, "hash").select("id", "chunk", "hash", (place == F.col("first")).alias("is_first")))
    marks = places.groupBy("id").agg(F.collect_list("chunk").alias("marks"))
    compared = fields.join(marks.hint("merge"), "id").select("id", "text_", "marks").mapInArrow(texts, "hash bigint, bytes binary")
    clashes = compared.groupBy("hash", "bytes").agg(F.lit(1).alias("one")).groupBy("hash").count().where("count > 1").select("hash")
    return join_stored(places.where("not is_first"), clashes, "hash", "left_anti").select("id", "chunk").distinct()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all rows and columns, their texts without passages that an earlier document has.

    A text made of such passages only becomes empty.  Null texts stay null, and
    rows without an id stay as they are.
    """
    name, columns = free_name(docs, "repeated_chunks"), docs.columns
    marks = repeated_chunks(docs, id_col, text_col).groupBy(F.col("id").alias(id_col)).agg(F.collect_list("chunk").alias(name))
    marks = marks.where(F.array_min(name) < LINE)  # without a repeated chunk or run nothing is removed
    marked = docs.join(marks.hint("merge"), id_col, "left").select(*columns, name)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            for i, own in enumerate(batch.column(name).to_pylist()):
                if own and texts[i]:
                    texts[i] = drop_repeats(texts[i].encode(), own).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type)).select(columns)

    return marked.mapInArrow(remove, docs.schema)
