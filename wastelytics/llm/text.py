"""Vectorised access to Arrow string columns: byte views, blocks of rows and hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Rows are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 4 << 20

# Words are runs of ASCII letters, digits and any non-ASCII character; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unit_interval(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and the row limits in them; null reads as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[limits[0] : limits[-1]], limits - limits[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer row is a slice of its own."""
    _, limits = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(limits, limits[at] + size, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def by_block(texts: pa.Array, function: Callable[[pa.Array], pa.Array], kind: pa.DataType, size: int = BLOCK_BYTES) -> pa.Array:
    """``function`` over every block of rows, as one array of the same length."""
    parts = [function(part).cast(kind) for part in blocks(texts, size)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def runs(raw: np.ndarray, limits: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and lengths of all runs of bytes where ``inside`` is true, and the rows'
    limits among them. No run goes on into the next row."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(limits), np.int64)
    before = np.concatenate(([False], inside[:-1]))
    before[limits[:-1][limits[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[limits[1:][limits[1:] > 0] - 1] = False
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    padded = np.concatenate((raw, np.zeros(8, np.uint8)))
    eights = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    rows, at, left = slice(None), starts, lengths
    while len(at):
        hashes[rows] = mix(hashes[rows] ^ (eights[at] & _MASKS[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes, starts, lengths, np.searchsorted(starts, limits)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each row's limits in that array."""
    raw, limits = utf8(texts)
    hashes, _, _, own = runs(_LOWER[raw], limits, _IN_WORD[raw])
    return hashes, own


def shingles(hashes: np.ndarray, limits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words; a shorter row that has words gives one."""
    counts = np.diff(limits)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(kept)))
    first = np.repeat(limits[:-1] - ends[:-1], kept) + np.arange(ends[-1])
    last = np.repeat(limits[1:], kept)
    out = np.zeros(len(first), np.uint64)
    for step in range(size):
        at = first + step
        there = at < last
        out = np.where(there, mix(out * _MULTIPLIER + hashes[np.minimum(at, max(len(hashes) - 1, 0))]), out) if len(first) else out
    return out, ends
