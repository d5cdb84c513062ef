"""Run one job and write its result as Parquet.

    spark-submit --master yarn --py-files corpflow.zip corpflow/__main__.py registry.company_master /data/warehouse /data/out/cm
    python -m corpflow risk_table.risk_indicator_table /data/warehouse /data/out/risk --shuffle-partitions 2000

The job is ``<module>.<function>`` of ``corpflow.plans`` (or ``sources.ingest.ingest_fx_reports``); it is
called with (spark, data_dir) and its DataFrame is written to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from corpflow.session import build_session, size_shuffle_partitions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. registry.company_master")
    parser.add_argument("data_dir", help="folder with one Parquet dataset per input table")
    parser.add_argument("output", help="new folder the result is written to")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="shuffle partitions; 0 sizes them from the input (about 256 MB each)")
    parser.add_argument("--output-dir", default=None, help="root for tables that jobs publish (corpflow.output.dir)")
    args = parser.parse_args(argv)

    module_name, function_name = args.job.rsplit(".", 1)
    package = "corpflow" if module_name.startswith("sources.") else "corpflow.plans"
    job = getattr(importlib.import_module(f"{package}.{module_name}"), function_name)
    extra = {"corpflow.output.dir": args.output_dir} if args.output_dir else None
    fixed = args.shuffle_partitions if args.shuffle_partitions else None
    spark = build_session(args.master, "corpflow-" + function_name, fixed, extra)
    if args.shuffle_partitions == 0:
        size_shuffle_partitions(spark, args.data_dir)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
