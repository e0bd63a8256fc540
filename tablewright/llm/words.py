"""Words and word shingles of whole Arrow batches, hashed with NumPy.

The Python side of the text operators works on a batch's UTF-8 buffer as one
array, so a task never loops over words.  Memory follows the batch, and for
the hashing itself a fixed block of it, however long a single text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_powers = (np.ones(1, _U64), np.ones(1, _U64))


def normalized_words(text: Column) -> Column:
    """Lower-case words (runs of letters, marks and digits) joined by single
    spaces; a null text or one without words gives the empty string."""
    lower = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.trim(F.regexp_replace(lower, r"[^\p{L}\p{M}\p{N}]+", " "))


def comparable_text(text: Column) -> Column:
    """:func:`normalized_words`, or for a text of symbols alone its symbols, so
    that such texts still equal their copies."""
    words = normalized_words(text)
    symbols = F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"\s+", " "))
    return F.when(words != "", words).otherwise(symbols)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _BLOCK_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and each text's bounds."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    _, bounds, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(bounds, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the words (runs of bytes above 0x20), and the
    bounds of each text's words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = data > 32
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | text_start[1:-1]
    last[:-1] &= ~word[1:] | text_start[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span; ``ends`` must not decrease."""
    out = np.empty(len(starts), _U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK_BYTES, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_table(b - a)
        sums = np.zeros(b - a + 1, _U64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * power[:b - a], out=sums[1:])
        out[i:j] = mix((sums[ends[i:j] - a] - sums[starts[i:j] - a]) * inverse[starts[i:j] - a])
        i = j
    return out


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and the bounds of each text's words."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(data, starts, ends), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, in order, and their bounds.
    A text of fewer words has one shingle, a text without words none."""
    lengths = np.diff(bounds)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    if not out_bounds[-1]:
        return np.zeros(0, _U64), out_bounds
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    padded = np.concatenate([words, np.zeros(n, _U64)])
    factors = [_U64(pow(_BASE, k + 1, 2**64)) for k in range(n)]
    values = np.zeros(len(at), _U64)
    for k, factor in enumerate(factors):
        values += padded[at + k] * factor
    for i in np.flatnonzero((lengths > 0) & (lengths < n)):
        own = words[bounds[i]:bounds[i + 1]]
        values[out_bounds[i]] = np.sum(own * np.array(factors[:len(own)], _U64), dtype=_U64)
    return mix(values), out_bounds


def batches_of(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch],
               most_bytes: int = 4 << 20) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that gives ``work`` slices of a few MB of text,
    so that a batch of very long texts needs no more memory than others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
            start = 0
            while start < batch.num_rows:
                stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
                stop = min(max(stop, start + 1), batch.num_rows)
                yield work(batch.slice(start, stop - start))
                start = stop
    return run
