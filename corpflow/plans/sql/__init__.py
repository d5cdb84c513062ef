"""Reference SQL, one file per query, stating in plain SQL what the query returns.

The files are written for DuckDB over the same tables registered as views
under their own names; tests run them next to the Spark plans and compare.
``_common.sql`` defines shared macros (text cleaning, the registry survivor
rule) and is placed in front of every query's text.
"""

from __future__ import annotations

from importlib import resources

COMMON = "_common.sql"


def _read(file_name: str) -> str:
    return resources.files(__name__).joinpath(file_name).read_text(encoding="utf-8")


def common_sql() -> str:
    """The shared macros (text cleaning, survivors, features, scores) that every reference query starts with."""
    return _read(COMMON)


def reference_sql(name: str) -> str:
    """Shared macros followed by the text of ``<name>.sql``."""
    return _read(COMMON) + "\n" + _read(f"{name}.sql")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
