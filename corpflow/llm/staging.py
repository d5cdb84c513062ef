"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corpflow.session import checkpoint_dir
from corpflow.sources.files import stage_parquet

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def staged(df: DataFrame) -> DataFrame:
    """Writes ``df`` once and continues from the files.

    Later passes and retried tasks read the files instead of repeating the
    work, so a lost executor costs little. The folder is the session's
    ``spark.checkpoint.dir``, which every executor sees.
    """
    return stage_parquet(df, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpflow-staged/{uuid.uuid4().hex}")


def shared_file(spark: SparkSession, data: bytes) -> str:
    """Puts a file within reach of all executors; each fetches its own copy, at ``SparkFiles.get`` of this name."""
    name = f"corpflow-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(data)
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def limit_batches(spark: SparkSession, most: int = 8 << 20) -> None:
    """Lets Python workers get rows in batches of about ``most`` bytes, unless the session sets a size itself.

    Spark and the worker each hold a whole batch, and with long texts the
    usual size takes more memory than the work on them. Plans read the setting
    when they run, so it stays for the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, f"{most}b")
