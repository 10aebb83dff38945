"""Hashed features of words and bytes, computed over whole buffers with NumPy."""

from __future__ import annotations

import numpy as np

from kindred.llm.texts import ALNUM_LOWER

MIX = np.uint64(0x9E3779B97F4A7C15)
PREFIXES = (4, 5, 6)


def eight_bytes(buffer: bytes) -> np.ndarray:
    """The eight bytes from each place of ``buffer`` as one little-endian number; the last seven places are left out."""
    return np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))


def low_bytes(n: np.ndarray) -> np.ndarray:
    """Masks of the ``n`` lowest bytes, all eight from 8 on."""
    return np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * np.clip(n, 1, 8).astype(np.uint64))


def word_spans(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run without spaces."""
    inside = np.frombuffer(buffer, np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def word_hashes(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte of each word."""
    at = eight_bytes(buffer)
    hashes = (at[starts] & low_bytes(lengths)) * MIX
    step, longer = 8, np.flatnonzero(lengths > 8)
    while len(longer):
        more = at[starts[longer] + step] & low_bytes(lengths[longer] - step)
        hashes[longer] = (hashes[longer] ^ (hashes[longer] >> np.uint64(29)) ^ more) * MIX
        step += 8
        longer = longer[lengths[longer] > step]
    return hashes ^ (hashes >> np.uint64(32))


def word_features(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows for each word of all texts, and the text of each word.

    A word has two rows of its own, so that words that clash in one differ in
    the other, and one for each of its beginnings.
    """
    buffer = b" ".join([*(t.translate(ALNUM_LOWER) for t in texts), b" " * 16])
    starts, lengths = word_spans(buffer)
    ends = np.cumsum([len(t) + 1 for t in texts])
    whole = word_hashes(buffer, starts, lengths)
    head, down = eight_bytes(buffer)[starts], np.uint64(64 - bits)
    rows = [whole * MIX >> down, (whole ^ np.uint64(0x5BD1E995)) * np.uint64(0xC2B2AE3D27D4EB4F) >> down]
    for n in PREFIXES:
        rows.append(((head & low_bytes(np.minimum(lengths, n))) + np.uint64(n)) * MIX >> down)
    return np.stack(rows, 1).astype(np.int32), np.searchsorted(ends, starts, "right")
