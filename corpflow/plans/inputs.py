"""Shared inputs of the jobs: tables, anchors, windows and the company spine.

One ``Inputs`` object per run reads each table once (lazily) and resolves each
anchor date once, so that many indicators built in one run share scans and
the anchor becomes a literal that Catalyst can push into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.sources.tables import DATE_COLUMNS, read_table

# The registry snapshot a run reads and the run date, as used by the jobs.
RUN_SNAPSHOT = "20240331"
RUN_DATE = _dt.date(2024, 3, 31)
RUN_MONTH = "202403"
PREVIOUS_SNAPSHOT = "20240229"


class Inputs:
    """Lazily read tables of one data folder, with per-run caches."""

    def __init__(self, spark: SparkSession, data_dir: str, snapshot: str = RUN_SNAPSHOT):
        self.spark = spark
        self.data_dir = data_dir
        self.snapshot = snapshot
        self._tables: dict[str, DataFrame] = {}
        self._anchors: dict[str, _dt.date | None] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def registry(self, dt: str | None = None) -> DataFrame:
        """Registry rows of one snapshot (the run snapshot by default)."""
        return self.table("corp_registry").where(F.col("dt") == F.lit(dt or self.snapshot))

    def spine(self) -> DataFrame:
        """Target companies: distinct corp_code of the run snapshot."""
        return self.registry().select("corp_code").distinct()

    def anchor(self, name: str) -> _dt.date | None:
        """Latest business date of a dated table: one scalar from its date column alone, computed once."""
        if name not in self._anchors:
            column = DATE_COLUMNS[name]
            self._anchors[name] = self.table(name).agg(F.max(column)).first()[0]
        return self._anchors[name]

    def window(self, name: str, months: int = 12) -> DataFrame:
        """Rows of ``name`` in the trailing window ending on its anchor, both ends inclusive."""
        anchor = self.anchor(name)
        column = DATE_COLUMNS[name]
        if anchor is None:
            return self.table(name).where(F.lit(False))
        start = add_months(anchor, -months)
        return self.table(name).where(F.col(column).between(F.lit(start), F.lit(anchor)))

    def window_start(self, name: str, months: int = 12) -> _dt.date | None:
        anchor = self.anchor(name)
        return None if anchor is None else add_months(anchor, -months)


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month arithmetic as Spark's ``add_months``: the day is clamped to the month end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (next_first - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(day.day, last))
