"""Vectorised hashing of words and windows inside Arrow batches.

A batch of texts is hashed as one byte array, so the cost is a few array passes per byte and no
Python code runs per word. Batches are cut into slices of about ``SLICE_BYTES`` to bound memory;
a single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that separate words: the space and the controls from tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: The same and all other ASCII characters that are neither letters nor digits.
BLANK_OR_MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int) -> np.ndarray:
    """``n`` fixed odd random factors, the same for every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_LETTER = multipliers(512)[256:]


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` that hold about ``limit`` characters each, in order."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[str | None], separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the text each word belongs to.

    Words are maximal runs of bytes that are not ``separators``; null texts have none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    blank = separators[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = ends - begins
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = _LETTER[data[~blank]] * multipliers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(text_ends, begins, side="right")


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive values (fewer values: an empty array)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(multipliers(width)):
        total += hashes[j : j + n] * factor
    return mix(total)


def holder_lists(keys: np.ndarray, holders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per distinct key with the sorted distinct ids that hold it: ``hash``, ``ids``.

    Grouping inside each batch keeps a key that very many ids hold from sending a row for each.
    """
    if not len(keys):
        return
    order = np.lexsort((holders, keys))
    keys, holders = keys[order], holders[order]
    change = np.ones(len(keys), bool)
    change[1:] = keys[1:] != keys[:-1]
    once = change.copy()
    once[1:] |= holders[1:] != holders[:-1]
    keys, holders, change = keys[once], holders[once], change[once]
    firsts = np.flatnonzero(change)
    offsets = pa.array(np.append(firsts, len(keys)), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(holders, pa.int64()))
    rows = pa.RecordBatch.from_arrays([pa.array(keys[firsts].view(np.int64)), lists], ["hash", "ids"])
    for start in range(0, len(rows), 50_000):
        yield rows.slice(start, 50_000)
