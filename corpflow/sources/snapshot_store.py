"""A versioned store of snapshot partitions with retention and compaction.

A store folder holds immutable versions ``v-<UTC stamp>-<id>``, each a Parquet
table partitioned by the snapshot column; the greatest version name is the
current one. Publishing or expiring snapshots writes a new version, so a
reader never sees a half-written table and a stopped job leaves the current
version intact. Expired snapshots are absent from every new version; the
files of superseded versions are left to the storage's lifecycle rules,
because this library deletes only what it wrote in the same run.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpflow.operators.snapshots import retention_keep
from corpflow.sources.files import list_dirs, read_small_text, write_small_text


def _new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = [d for d in list_dirs(spark, root) if d.startswith("v-")]
    return max(versions) if versions else None


SCHEMA_FILE = "_schema.json"


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the store, with the schema it was published with (also when it is empty)."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version in snapshot store {root}")
    path = f"{root.rstrip('/')}/{version}"
    schema = read_small_text(spark, f"{path}/{SCHEMA_FILE}")
    reader = spark.read.schema(StructType.fromJson(json.loads(schema))) if schema else spark.read
    return reader.parquet(path)


def publish_version(df: DataFrame, root: str, part: str = "dt") -> str:
    """Write ``df`` as a new version partitioned by ``part``.

    Small snapshots are gathered into one file each; adaptive execution splits large ones over several tasks.
    """
    laid_out = df.hint("rebalance", part)
    name = _new_version_name()
    path = f"{root.rstrip('/')}/{name}"
    laid_out.write.mode("errorifexists").partitionBy(part).parquet(path)
    ordered = StructType([f for f in df.schema.fields if f.name != part] + [df.schema[part]])
    write_small_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", ordered.json())
    return name


def retain_snapshots(spark: SparkSession, root: str, as_of: _dt.date, days: int, part: str = "dt") -> DataFrame:
    """Keep snapshots dated on or after ``as_of - days`` plus the newest; publish them compacted as a new version.

    Returns one row per kept snapshot with its row count.
    """
    current = read_store(spark, root).withColumn(part, F.col(part).cast("string"))
    values = [r[0] for r in current.select(part).distinct().collect()]
    keep = retention_keep(values, as_of, days)
    kept = current.where(F.col(part).isin(keep))
    publish_version(kept, root, part)
    stored = read_store(spark, root).withColumn(part, F.col(part).cast("string"))
    return stored.groupBy(part).agg(F.count(F.lit(1)).alias("n_rows"))
