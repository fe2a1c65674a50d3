"""Word and shingle hashes of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text makes a chunk of its own.
CHUNK_BYTES = 2_000_000

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes, about ``CHUNK_BYTES`` at a time.
    Null text is empty; binary values stay as they are."""
    for batch in batches:
        texts = [t.encode() if isinstance(t, str) else t or b"" for t in batch.column(column).to_pylist()]
        first = held = 0
        for i, text in enumerate(texts):
            if held and held + len(text) > CHUNK_BYTES:
                yield batch.slice(first, i - first), texts[first:i]
                first, held = i, 0
            held += len(text)
        if len(texts) > first:
            yield batch.slice(first), texts[first:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z in lower case, and where each text's words begin
    (one entry more than texts). Words are separated by ASCII white space."""
    data = LOWER[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, int)
    lengths = ends - starts
    letters = np.flatnonzero(~space)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(len(letters)) - np.repeat(first, lengths)
    values = BYTE_VALUES[data[letters]] * powers(BASE, int(lengths.max()))[inside]
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order. Fewer words make one shorter run."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i, factor in enumerate(powers(WORD_BASE, n)):
        total += words[i : len(words) - n + 1 + i] * factor
    return mix(total + np.uint64(n))
