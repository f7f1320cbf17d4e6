"""Whole texts as numpy byte arrays, and fingerprints of spans inside them.

Spark hands tasks Arrow batches. The helpers here view a batch's text column as
one byte array with offsets, in chunks of a few megabytes, so that per-document
work is a handful of numpy passes and memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their UTF-8 bytes and the offsets of each text in them.

    A chunk holds whole texts of about ``max_bytes`` together; a longer text is
    a chunk of its own. A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, starts, values = texts.buffers()
        offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the fingerprint base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        first = np.ones(1, np.uint64)
        _powers = np.concatenate([first, np.multiply.accumulate(np.full(size, BASE, np.uint64))])
        _inverses = np.concatenate([first, np.multiply.accumulate(np.full(size, _INVERSE, np.uint64))])
    return _powers, _inverses


def running_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_keys` takes the fingerprint of any span in constant time."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _tables(len(values))[0][: len(values)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the spans [start, end): equal spans have equal keys wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _tables(len(sums))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every run of word bytes; runs never cross documents."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def byte_set(excluded: bytes) -> np.ndarray:
    """Table of the bytes that belong to words: all but ``excluded``."""
    table = np.ones(256, bool)
    table[np.frombuffer(excluded, np.uint8)] = False
    return table


SPACES = b" \t\n\x0b\x0c\r"
NOT_SPACE = byte_set(SPACES)
ALPHANUMERIC = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
