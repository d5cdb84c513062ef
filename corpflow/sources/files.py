"""File sources and sinks: staged Parquet, partitioned snapshots, CSV, JSON lines,
text files, key-value exports and envelopes.

Writers never delete paths they were given: partitioned tables are replaced
one partition at a time (dynamic partition overwrite), and scratch folders
are unique per run and removed only by the run that made them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short UTF-8 text file (metadata such as a schema) through the cluster file system."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a short text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class RunScratch:
    """A scratch folder unique to one run; ``cleanup`` removes only that folder."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.path = f"{parent.rstrip('/')}/_run-{uuid.uuid4().hex}"

    def sub(self, name: str) -> str:
        return f"{self.path}/{name}"

    def cleanup(self) -> None:
        fs, p = _fs_path(self.spark, self.path)
        if fs.exists(p):
            fs.delete(p, True)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and continue from the files (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Idempotently replace the partitions present in ``df`` (others stay).

    Adaptive execution gathers small partition values and splits large ones,
    so the number of writing tasks follows the data.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def replace_partition(df: DataFrame, path: str, column: str, value: object, compression: str | None = None) -> None:
    """Make ``df`` the whole content of partition ``column=value``, also when it has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}", compression=compression)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns keep their types)."""
    return spark.read.schema(schema).format(fmt).load(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", n_files: int | None = 1,
              mode: str = "errorifexists") -> None:
    """CSV with header, UTF-8. ``n_files=1`` gives one file (the rows pass through one task).

    An existing ``path`` is an error unless ``mode`` says otherwise.
    """
    out = df.coalesce(n_files) if n_files else df
    out.write.mode(mode).option("header", header).option("sep", sep).option("encoding", "UTF-8").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with a declared schema; header lines repeated by file concatenation are dropped.

    Lines are compared with the header as text, before their values get the
    declared types; a value that doesn't fit its type is NULL.
    """
    kinds = spark.createDataFrame([], schema).schema
    text = StructType([StructField(field.name, StringType()) for field in kinds])
    df = spark.read.schema(text).option("header", header).option("sep", sep).option("encoding", "UTF-8").csv(path)
    if header:
        repeated = F.lit(True)
        for name in df.columns:
            repeated = repeated & F.col(name).eqNullSafe(F.lit(name))
        df = df.where(~repeated)
    return df.select(*[F.col(field.name).try_cast(field.dataType).alias(field.name) for field in kinds])


def write_json_lines(df: DataFrame, path: str, n_files: int | None = None, mode: str = "errorifexists") -> None:
    """JSON lines, non-ASCII kept as is, dates as ISO text."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema; unparsable lines give NULL fields."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_text(df: DataFrame, column: str, path: str, n_files: int | None = None, mode: str = "errorifexists") -> None:
    """One line per row of ``column``, in ``n_files`` files when given."""
    out = df.select(F.col(column).cast("string").alias("value"))
    out = out.repartition(n_files) if n_files else out
    out.write.mode(mode).text(path)


def kv_export(df: DataFrame, key: str, value: str, path: str, n_ranges: int | None = None,
              mode: str = "errorifexists") -> None:
    """Load-ready ``rowkey<TAB>json`` lines, range-partitioned and sorted by key.

    Range partitioning makes every file cover one contiguous key range, which
    is what a sorted key-value bulk load needs; sorting happens within each
    partition, never on one machine. Without ``n_ranges`` the session's
    shuffle partitions decide, less those that adaptive execution gathers.
    """
    ranged = df.repartitionByRange(n_ranges, key) if n_ranges else df.repartitionByRange(key)
    lines = (ranged.sortWithinPartitions(key)
             .select(F.concat_ws("\t", F.col(key), F.col(value)).alias("value")))
    lines.write.mode(mode).text(path)


def run_folder(parent: str) -> str:
    """A new folder name under ``parent`` for one run's export (UTC stamp and a random suffix)."""
    import datetime as _dt

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{parent.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def envelope(df: DataFrame, topic: str, run_stamp: str) -> DataFrame:
    """Wrap each row as ``{"tn": topic, "data": {...}, "stamp": ...}`` JSON text."""
    return df.select(F.to_json(F.struct(
        F.lit(topic).alias("tn"), F.struct(*[F.col(c) for c in df.columns]).alias("data"),
        F.lit(run_stamp).alias("stamp"))).alias("value"))
