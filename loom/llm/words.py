"""Words of Arrow string columns as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than the six ASCII white-space characters. Its hash is a
polynomial in the word's bytes (each byte first mapped to a random odd number), taken
modulo 2**64 and mixed, so equal words have equal hashes anywhere and two different words
collide with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time: bounds the working memory at about 30 times this size.
PIECE = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


# For words without marks: everything in ASCII but letters and digits separates.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _byte_values(lower: bool, gaps: np.ndarray) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[gaps] = 0
    return values


_VALUES = {(lower, bare): _byte_values(lower, MARKS if bare else SPACE) for lower in (False, True) for bare in (False, True)}
_powers: dict[str, np.ndarray] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``size`` positions."""
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(size, PIECE + 4096), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_starts(raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> np.ndarray:
    """Byte positions at which a word begins; a word never runs on into the next text."""
    filled = ~gaps[raw]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    first[edges] = filled[edges]
    return np.flatnonzero(first)


def hash_words(texts: pa.Array, lower: bool = False, bare: bool = False,
               gaps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, the n + 1 word offsets of the texts, and word starts.

    ``lower`` makes the letters A-Z count as a-z; ``bare`` makes all ASCII marks separate words, and ``gaps``
    any set of bytes, given as 256 flags. Word starts are byte positions in the texts joined end to end.
    """
    raw, bounds = text_buffer(texts)
    values = _VALUES[lower, bare] if gaps is None else _byte_values(lower, gaps)
    starts = word_starts(raw, bounds, gaps if gaps is not None else MARKS if bare else SPACE)
    offsets = np.searchsorted(starts, bounds)
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE)))
        begin, end = starts[at], starts[to] if to < len(starts) else len(raw)
        up, down = power_tables(end - begin)
        terms = values[raw[begin:end]]
        terms *= up[:end - begin]
        own = starts[at:to] - begin
        hashes[at:to] = mix(np.add.reduceat(terms, own) * down[own])
        at = to
    return hashes, offsets, starts


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most_bytes`` of text each, one row at least."""
    if not len(batch):
        return
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words (none if there are fewer words)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    factor = np.uint64(0xC2B2AE3D27D4EB4F)
    for i in range(n):
        total = total * factor + words[i:i + count]
    return mix(total)
