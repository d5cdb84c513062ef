"""Column expressions over JSON text embedded in string columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_date(text: Column) -> Column:
    """Date from ISO text or local notation (``2023年5月1日``, ``2023/5/1``, ``2023.5.1``); NULL otherwise."""
    iso = F.regexp_replace(F.regexp_replace(text, r"[年月/.]", "-"), r"日", "")
    return F.coalesce(F.try_to_date(iso, "yyyy-M-d"), F.try_to_date(text, "yyyy-MM-dd"))


def json_latest_date(col: str | Column, field: str, cutoff: _dt.date | None = None, latest: bool = True) -> Column:
    """Latest (or first) date of ``field`` over a JSON array of objects; NULL unless it is before ``cutoff``.

    Unparsable JSON or dates give NULL.
    """
    items = F.from_json(_c(col), "array<map<string,string>>")
    dates = F.filter(F.transform(items, lambda m: local_date(m[field])), lambda d: d.isNotNull())
    picked = F.array_max(dates) if latest else F.array_min(dates)
    return picked if cutoff is None else F.when(picked < F.lit(cutoff), picked)


def json_keys_by_value(col: str | Column, value: str) -> Column:
    """Sorted keys of a JSON object whose value equals ``value`` (such as the parties that are plaintiffs)."""
    roles = F.from_json(_c(col), "map<string,string>")
    return F.array_sort(F.map_keys(F.map_filter(roles, lambda k, v: v == value)))
