"""Words of a whole Arrow batch of texts as 64-bit hashes, without a Python loop over words.

A batch of texts is one run of bytes plus the offset of each text. Word bounds come from a
table of separator bytes; each word's hash is a difference of running polynomial sums, so it
does not depend on where the word stands. Memory beside the batch stays bounded, as the sums
are taken over about a million bytes at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes 0x20 and 0x09-0x0D.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Everything in ASCII that is neither a letter nor a digit; all parts of multi-byte characters are kept.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# A-Z become a-z; other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, _STEP + 1)
        _POWERS.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over the whole result (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the texts' bytes, one after another
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # where each text begins in data

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each lower-cased word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            at = int(self.starts[i])
            j = max(i + 1, int(np.searchsorted(ends, at + _STEP, side="right")))
            up, down = _tables(int(ends[j - 1]) - at + 1)
            part = LOWER[self.data[at : ends[j - 1]]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * up[: len(part)], out=sums[1:])
            s, e = self.starts[i:j] - at, ends[i:j] - at
            out[i:j] = mix((sums[e] - sums[s]) * down[s])
            i = j
        return out


def return_memory() -> None:
    """Give freed memory back to the system, as a Python worker stays alive between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones; memory freed meanwhile is returned after each batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        return_memory()


def words_of(texts: pa.Array, separators: np.ndarray) -> Words:
    """Find the words of a string array; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, np.searchsorted(starts, offsets), starts, np.flatnonzero(stops) + 1, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` white-space separated words.

    A text with fewer words has one entry, its whole sequence; one without words has none.
    """
    words = words_of(texts, WHITE_SPACE)
    h, first = words.hashes(), words.first
    n = max(0, len(h) - size + 1)
    runs = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(31) + h[k : k + n])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            x = np.full(1, b - a, dtype=np.uint64)
            for k in range(a, b):
                x = mix(x * np.uint64(31) + h[k : k + 1])
            out.append(x)
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
