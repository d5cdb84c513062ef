"""Splitting and hashing the words of whole Arrow batches with numpy.

Texts are handled as one run of UTF-8 bytes per batch, so a task spends a few
nanoseconds on a byte instead of a Python call on a word. A word is a maximal
run of bytes other than ASCII white space. Words that repeat are then looked
up once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | _U64(1)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_CASED = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) | _U64(1)
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


_KEPT: dict[str, object] = {}


def kept(key: str, make: Callable[[], object]) -> object:
    """What a Python worker keeps from task to task: one thing at a time, so that the stages of a job don't add up."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Frees what an earlier stage of the job left in this worker, and gives unused memory back."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every bit depends on every other (a bijection)."""
    values = values ^ (values >> _U64(30))
    values = values * _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``most`` bytes of text, or of 32-bit ids; a longer row comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def column_batches(texts: pa.Array | pd.Series, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The texts of a column in small batches; there is at least one, which may be empty."""
    texts = pa.Array.from_pandas(texts, type=pa.large_string()) if isinstance(texts, pd.Series) else texts
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    yield from small_batches([batch], "text", most) if len(texts) else [batch]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of a batch of texts, in order: ``starts`` and ``ends`` in ``data``, and each text's word ``counts``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, cased: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; unless ``cased``, A-Z count as a-z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        terms = np.full(len(self.data), _BASE)
        terms[0] = 1
        np.multiply.accumulate(terms, out=terms)
        terms *= (_CASED if cased else _BYTES)[self.data]
        sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        del terms
        back = np.full(len(self.data), _INVERSE)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        return mix((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of its form, and where each form is first used."""
        codes, forms = pd.factorize(self.hashes(cased=True))
        first = np.empty(len(forms), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        return codes, first

    def take(self, which: np.ndarray) -> list[bytes]:
        """The given words as bytes."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]


def split_words(texts: pa.Array) -> Words:
    """Finds the words of every text; words never run across two texts."""
    data, offsets = text_bytes(texts)
    inside = IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return Words(data, offsets, np.flatnonzero(begins), np.flatnonzero(stops) + 1)


def per_text(values: np.ndarray, bounds: np.ndarray, how: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
    """Reduces the values of each text's words with ``how``; a text without words gets ``empty``."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, dtype=values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = how.reduceat(values, bounds[full])
    return out


def joined(parts: list[bytes], codes: np.ndarray, kind: type = np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """The values (as bytes) of ``parts[code]`` of all ``codes`` in one array, and where each begins and the last ends."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(kind).itemsize
    begins = np.cumsum(sizes) - sizes
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    at = np.arange(ends[-1]) + np.repeat(begins[codes] - ends[:-1], sizes[codes])
    return np.frombuffer(b"".join(parts), kind)[at], ends
