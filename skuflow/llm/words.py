"""Word and shingle hashing over UTF-8 text, vectorised with NumPy.

Texts are handled as bytes. Every byte of a non-ASCII character is 0x80 or
higher, so a character class that holds all non-ASCII characters is a class of
bytes too. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and nothing else.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

#: Bytes of words made of letters, digits and non-ASCII characters, once A-Z are lower-cased.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

#: Text is hashed in blocks of about this many bytes, which bounds the memory a text needs.
BLOCK_BYTES = 1 << 20

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def portions(items: list[bytes], size: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``size`` bytes each."""
    start = held = 0
    for i, item in enumerate(items):
        held += len(item)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(items):
        yield start, len(items)


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch whose texts hold about ``size`` bytes each, and these texts, so that few are copied at a time."""
    held = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = batch.slice(start, end - start)
            yield part, texts(part.column(column))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any span of ``data``."""
    up, _ = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start`` to ``end``; equal spans have equal hashes wherever they stand."""
    _, down = power_tables(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def word_hashes(data: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``, in order."""
    raw = np.frombuffer(data, np.uint8)
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(raw):
        end = min(len(raw), at + BLOCK_BYTES)
        while end < len(raw) and in_word[raw[end]]:  # a block ends between words
            gap = np.flatnonzero(~in_word[raw[end:end + 4096]])
            end = end + int(gap[0]) if len(gap) else min(len(raw), end + 4096)
        block = raw[at:end]
        edges = np.flatnonzero(np.diff(in_word[block].astype(np.int8), prepend=0, append=0))
        hashes.append(span_hash(prefix_hash(block), edges[::2], edges[1::2]))
        starts.append(edges[::2] + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(items: list[bytes], n_words: int, in_word: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n_words``-word shingles, with A-Z lower-cased.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for first, last in portions(items):
        part = items[first:last]
        hashes, starts = word_hashes(b"\n".join(part).translate(LOWER), in_word)
        offsets = np.cumsum([0, *(len(t) + 1 for t in part)])
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own, n = hashes[a:b], min(n_words, b - a)
            rolled = np.zeros(max(0, b - a - n + 1) if n else 0, np.uint64)
            for k in range(n):
                rolled = rolled * np.uint64(_BASE) + own[k:k + len(rolled)]
            yield distinct(mix(rolled + np.uint64(n)))
