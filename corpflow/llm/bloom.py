"""Bloom filters over 64-bit keys, built by many tasks and merged in Spark.

A filter holds two bit planes: cells hit at least once, and cells hit at least
twice. Every key that occurs twice has all its cells in the second plane, so
``repeated`` never misses a repeated key, and ``seen`` never misses a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.llm.words import mix

HASHES = 4
CELLS_PER_KEY = 16
MOST_CELLS = 1 << 29
SEGMENT_BYTES = 1 << 16
_SEGMENTS = "segment int, once binary, twice binary"


def cells_for(keys: int, most: int = MOST_CELLS) -> int:
    """Size of a filter for so many keys: a power of two, at most ``most``, which bounds the broadcast."""
    return min(most, 1 << max(10, int(keys * CELLS_PER_KEY - 1).bit_length()))


def _cells(keys: np.ndarray, cells: int) -> np.ndarray:
    """One row of cell numbers for each key; a key's cells differ, so one key never hits a cell twice."""
    first = mix(keys.view(np.uint64))
    step = (mix(first) | np.uint64(1))[:, None]
    return (first[:, None] + step * np.arange(HASHES, dtype=np.uint64)) & np.uint64(cells - 1)


def _pack(cells: np.ndarray, plane: np.ndarray) -> None:
    """Sets the bits of sorted, distinct cells."""
    if len(cells):
        byte = (cells >> np.uint64(3)).astype(np.int64)
        begins = np.flatnonzero(np.diff(byte, prepend=-1))
        bits = np.left_shift(1, (cells & np.uint64(7)).astype(np.int64)).astype(np.uint8)
        plane[byte[begins]] |= np.bitwise_or.reduceat(bits, begins)


def _bits(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (plane[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1


def _build(cells: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)
        for batch in batches:
            hit, times = np.unique(_cells(batch.column(0).to_numpy(zero_copy_only=False), cells), return_counts=True)
            again = hit[(times > 1) | (_bits(once, hit) == 1)]
            _pack(hit, once)
            _pack(again, twice)
        for k in range(0, len(once), SEGMENT_BYTES):
            part = once[k:k + SEGMENT_BYTES]
            if part.any():
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([k // SEGMENT_BYTES], pa.int32()), "once": [part.tobytes()],
                     "twice": [twice[k:k + SEGMENT_BYTES].tobytes()]})
    return build


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    once = twice = None
    for a, b in zip(rows["once"], rows["twice"], strict=True):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        once, twice = (a, b) if once is None else (once | a, twice | b | (once & a))
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def bloom_filter(keys: DataFrame, cells: int) -> Broadcast:
    """Filter over the single long column of ``keys``, broadcast to the executors.

    Its size is ``cells`` bits for each plane whatever the number of keys.
    Parts of the filter merge in two steps, so no task holds the parts of all
    tasks at once.
    """
    parts = keys.mapInArrow(_build(cells), _SEGMENTS)
    parts = parts.withColumn("turn", F.spark_partition_id() % 64)
    for by in (["segment", "turn"], ["segment"]):
        merged = parts.groupBy(*by).applyInPandas(_merge, _SEGMENTS)
        parts = merged.withColumn("turn", F.lit(0))
    planes = np.zeros((2, cells // 8), np.uint8)
    for row in merged.toLocalIterator():
        at = row["segment"] * SEGMENT_BYTES
        for plane, part in zip(planes, (row["once"], row["twice"]), strict=True):
            plane[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(planes)


def seen(planes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key that was added, and for few others."""
    return _bits(planes[0], _cells(keys, planes.shape[1] * 8)).all(axis=1)


def repeated(planes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key that was added twice or more, and for few others."""
    return _bits(planes[1], _cells(keys, planes.shape[1] * 8)).all(axis=1)
