"""Word and shingle hashes of whole batches of texts, in NumPy over Arrow's UTF-8 bytes.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A hash
is 64 bits wide and depends on the word alone, so it is the same on every
executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes: first row, end row, bytes, byte offsets.

    A null text counts as empty. One text is never cut, however long it is.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    ends = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        offsets = ends[start:end + 1].astype(np.int64)
        yield start, end, data[offsets[0]:offsets[-1]], offsets - offsets[0]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                fold: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the number of words before each text (and in total), and where words start and end.

    ``fold`` maps each byte to the one that is hashed for it; bytes mapped to a blank part words.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    low = fold[data]
    inside = ~_SPACE[low]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:n]
    ends = np.flatnonzero(stops) + 1
    power, inverse = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[low] * power[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    total, counts = len(words), np.diff(first)
    out = np.zeros(total, np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(total)
    for i in range(size):
        part = words[i:] * np.uint64(pow(_BASE, i + 1, 2**64))
        out[:total - i] += np.where(left[:total - i] > i, part, np.uint64(0))
    opening = np.zeros(total, bool)
    opening[first[:-1][counts > 0]] = True
    keep = (left >= size) | opening
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mixed(out[keep]), np.concatenate([[0], np.cumsum(per_text)])


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """A hash for each run of words, from its start to its end or else to the next start; the order of the words counts."""
    power, inverse = _powers_up_to(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    ends = np.append(starts[1:], len(words)) if ends is None else ends
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def characters(data: np.ndarray) -> np.ndarray:
    """The number of characters before each byte, and in total."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def permutations(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and summands of ``count`` universal hash functions."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2**63, count, dtype=np.uint64))


def minhashes(shingles: np.ndarray, first: np.ndarray, functions: tuple[np.ndarray, np.ndarray],
              kind: type[np.unsignedinteger] = np.uint32) -> np.ndarray:
    """For each text the smallest value of its shingles under each function, of 32 or 64 bits; all ones without shingles."""
    filled = np.diff(first) > 0
    out = np.full((len(functions[0]), len(filled)), np.iinfo(kind).max, kind)
    spare = np.uint64(64 - np.iinfo(kind).bits)
    if filled.any():
        starts = first[:-1][filled]
        for j, (a, b) in enumerate(zip(*functions)):
            values = ((shingles * a + b) >> spare).astype(kind)
            out[j, filled] = np.minimum.reduceat(values, starts)
    return out.T
