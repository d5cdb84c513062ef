"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def about(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of ``rows``, the same ones each time: those whose ``key`` hashes below the share wanted."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
