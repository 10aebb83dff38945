"""SimHash near-duplicates found through Golay-code keys.

Texts get 64-bit fingerprints; texts link where fingerprints differ in few
bits.  To find links without comparing everything, a fingerprint is cut into
four segments of 16 bits.  Three errors leave at least one segment untouched.
Of the other 48 bits, 23 are decoded with the perfect Golay code: two words of
23 bits that differ in at most two places always share a codeword within
distance four of both, and a word has one or six of those.  Each untouched
segment with each such codeword is a key.  If all three errors fall into the 23
bits, the remaining 41 bits agree and are a key of their own.  Fingerprints that
share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.components import connected_components
from kindred.llm.texts import as_bytes, join_stored, slices
from kindred.settings import materialize

MAX_BITS = 3
HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011
#: Groups up to this size are compared by shifting a whole batch; larger ones one by one.
SMALL_GROUP = 9
#: Groups beyond this size are divided further by exact bits before they are compared.
LARGE_GROUP = 4096
BIT_TABLE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts, n = [b" ".join(words)], 1
    else:
        parts, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, n)
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BIT_TABLE
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every text, the 64 bits as a signed long.  A null text counts as empty."""
    fields = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    schema = fields.select(fields.columns[0], F.lit(0).cast("bigint").alias("fingerprint")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_"):
                found = np.fromiter((text_fingerprint(t, shingle) for t in as_bytes(part, "text_")), np.uint64, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return fields.mapInArrow(scan, schema)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


def codeword_steps() -> np.ndarray:
    """For each syndrome, the bit patterns of weight four or less that lead to a codeword; unused places repeat the first."""
    patterns = np.array([sum(1 << b for b in c) for k in range(5) for c in combinations(range(23), k)], np.int64)
    found: list[list[int]] = [[] for _ in range(2048)]
    for s, p in zip(syndrome(patterns).tolist(), patterns.tolist()):
        found[s].append(p)
    return np.array([f + [f[0]] * (6 - len(f)) for f in found], np.int64)


def golay_keys(prints: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and for each key the index of its fingerprint."""
    keys, owners = [], []
    index = np.arange(len(prints))
    for segment in range(4):
        low = np.uint64(16 * segment)
        exact = (prints >> low & np.uint64(0xFFFF)).astype(np.int64)
        rest = prints >> (low + np.uint64(16)) if segment < 3 else np.zeros_like(prints)
        rest = rest << low | prints & ((np.uint64(1) << low) - np.uint64(1))  # the other 48 bits
        part = (rest & np.uint64((1 << 23) - 1)).astype(np.int64)
        near = part[:, None] ^ steps[syndrome(part)]
        tag = np.int64(segment << 60)
        for k in range(6):
            use = slice(None) if k == 0 else np.flatnonzero(near[:, k] != near[:, 0])
            keys.append(tag | exact[use] << 12 | near[use, k] >> 11)
            owners.append(index[use])
        keys.append(tag | np.int64(1 << 59) | exact << 25 | (rest >> np.uint64(23)).astype(np.int64))
        owners.append(index)
    return np.concatenate(keys), np.concatenate(owners)


def group_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one group that are connected through steps of ``max_bits`` or fewer."""
    if len(prints) > LARGE_GROUP:
        blocks = [np.uint64(((1 << w) - 1) << s) for s, w in ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))]
        for kept in combinations(blocks, len(blocks) - max_bits):
            masked = prints & np.bitwise_or.reduce(np.array(kept))
            order = np.argsort(masked, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(masked[order])) + 1):
                if len(same) > 1:
                    yield from walk(prints[same], max_bits)
    else:
        yield from walk(prints, max_bits)


def walk(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Breadth-first search over the bit distances; each fingerprint reached links to where the search began."""
    left = prints
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                queue += list(reached)
                yield np.full(len(reached), root), reached


def compare_sorted(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff(np.append(heads, len(keys)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, len(keys))):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(same):
            break
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
        yield prints[near], prints[near + step]
    for head, size in zip(heads[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        yield from group_links(prints[head : head + size], max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs in ``prints.fingerprint`` that connect all within ``max_bits`` bits.

    The links are a subset that keeps every component whole, about one per
    fingerprint and key, never all pairs of a group.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = codeword_steps()
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(own), 1 << 16):
                part = own[i : i + (1 << 16)]
                keys, owners = golay_keys(part.view(np.uint64), steps)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners])], names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in compare_sorted(keys, own, max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            own = np.concatenate([own, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            yield from links(keys[:ready], own[:ready])
            keys, own = keys[ready:], own[ready:]
        yield from links(keys, own)

    keyed = prints.select("fingerprint").distinct().mapInArrow(spread, "key bigint, fingerprint bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fingerprint, component_id)``: documents joined by chains of fingerprints within ``max_bits`` bits.

    ``component_id`` is the smallest id of the component.  Empty and null texts
    share fingerprint 0.  Repeated rows stay repeated; a null id never names a
    component unless no other member has an id.  Other columns are ignored.
    """
    own = materialize(fingerprints(docs, id_col, text_col, shingle))
    name = own.columns[0]
    texts = materialize(own.groupBy("fingerprint").agg(F.min(name).alias("first")))
    roots = connected_components(fingerprint_links(texts, max_bits))
    linked = texts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    moved = linked.join(least, "root").where("first is null or component_id < first").select("fingerprint", "component_id")
    named = texts.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return own.join(named, "fingerprint").select(name, "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id, and all their columns.

    Rows that repeat an id stand and fall together; rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    return join_stored(docs, found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti")
