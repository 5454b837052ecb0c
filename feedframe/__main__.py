"""Run one job from the command line and write its result as Parquet.

    python -m feedframe print_feeds.load_fixed_width_feed /data/landed /data/out/fixed_details
    python -m feedframe streaming.jobs.stream_word_counts /data/landed /data/out/word_counts

The job is ``<module>.<function>`` under ``feedframe.plans`` (or a path under ``feedframe``, such as
``streaming.jobs.<function>``); every job takes ``(spark, tables_dir)``. The session comes from the environment
(``spark-submit`` settings or the defaults); jobs that write also need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Find ``module.function`` in ``feedframe.plans`` first, then anywhere under ``feedframe``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise ValueError(f"give the job as <module>.<function>, not {name!r}")
    for prefix in ("feedframe.plans.", "feedframe."):
        try:
            found = getattr(importlib.import_module(prefix + module), function, None)
        except ModuleNotFoundError:
            continue
        if callable(found):
            return found
    raise ValueError(f"no job named {name!r}")


def main(argv: Sequence[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m feedframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. print_feeds.load_fixed_width_feed")
    parser.add_argument("tables_dir", help="folder of landed tables named <table>.parquet")
    parser.add_argument("out", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result (default errorifexists)")
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    spark = SparkSession.builder.appName(f"feedframe {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
