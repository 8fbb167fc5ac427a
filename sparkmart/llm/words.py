"""Word and shingle hashes of whole texts, computed on Arrow buffers.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased; other bytes are kept. All texts of a slice are hashed at
once with numpy, so the cost does not depend on Python objects per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # features of texts need some forty times as much
BATCH_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 10)


def text_batches(batches: Iterator[pa.RecordBatch], text: str | int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that what is
    made of a batch stays small too; a longer text is a batch of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + size)))
            yield batch.slice(start, end - start)
            start = end


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into the bytes) for slices of about
    SLICE_BYTES; a longer text is a slice of its own. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's offsets into them."""
    global _POWERS
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_text = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_of_text] = inside[starts_of_text]
    starts = np.flatnonzero(first)
    where = np.flatnonzero(inside)
    at = np.flatnonzero(first[where])
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(at, len(where)))
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()))
    place = np.arange(len(where)) - np.repeat(at, lengths)
    hashes = np.add.reduceat(_BYTE[_LOWER[data[where]]] * _POWERS[place], at)
    return mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-word shingles.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none."""
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        size = max(0, len(words) - n + 1)
        shingles = np.zeros(size, dtype=np.uint64)
        for k in range(n):
            shingles = (shingles + words[k : k + size]) * _STEP
        shingles = mix(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(shingles[a : b - n + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short], np.uint64) * _STEP + w)[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)
