"""Session settings and shared storage locations.

Jobs never pick machine-local folders on their own: checkpoints and written
tables go under the shared folder named by ``spark.checkpoint.dir`` (or an
explicit ``corpflow.output.dir``). Only when the session names neither, as in
a local test session, is a private scratch folder made.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: AQE re-plans shuffles at runtime (coalescing
# small partitions and splitting skewed join partitions), ANSI stays on so
# bad casts are explicit (we use try_* functions), and session time is UTC so
# dates derived from timestamps do not depend on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "corpflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; ``master=None`` keeps the one spark-submit gives."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private scratch folder only when unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="corpflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (history, snapshots, exports).

    ``corpflow.output.dir`` wins; otherwise a sub-folder of the shared
    checkpoint folder.
    """
    explicit = spark.conf.get("corpflow.output.dir", None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "corpflow-tables")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    Used where one intermediate result feeds several passes (quantiles, then
    segments, then scores): later passes read the checkpoint instead of
    recomputing the joins, and a lost executor costs a re-read, not a replay
    of the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size on storage of the given files or folders (a metadata call per path, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        if fs.exists(hadoop_path):
            total += fs.getContentSummary(hadoop_path).getLength()
    return int(total)


def size_shuffle_partitions(spark: SparkSession, data_dir: str, target_bytes: int = 256 << 20,
                            minimum: int = 200) -> int:
    """Set ``spark.sql.shuffle.partitions`` so that one shuffle partition holds about ``target_bytes`` of input.

    AQE then coalesces partitions that turn out small, so sizing for the input is an upper bound that keeps
    each task's share of a large shuffle within executor memory. Returns the number set.
    """
    from corpflow.sources.tables import SCHEMAS, table_path

    size = input_bytes(spark, [table_path(data_dir, name) for name in SCHEMAS])
    parts = max(minimum, -(-size // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    return parts
