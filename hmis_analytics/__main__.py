"""Command line: build the warehouse, or run one job and write its result.

    python -m hmis_analytics build --data-dir IN --output-dir OUT
    python -m hmis_analytics load-json --json-dir EXPORTS --output-dir OUT
    python -m hmis_analytics run service_volumes --data-dir IN --output-dir OUT
    python -m hmis_analytics list

Exit status: 0 on success, 2 when a run gate fails, 1 on any other error.
Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    from hmis_analytics import jobs

    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hmis_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build and publish the whole warehouse")
    build.add_argument("--data-dir", required=True)
    build.add_argument("--output-dir", required=True)
    build.add_argument("--max-quarantine-rate", type=float, default=0.10)
    load = sub.add_parser("load-json", help="land a folder of JSON exports and write the fact from them")
    load.add_argument("--json-dir", required=True)
    load.add_argument("--output-dir", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--output-dir", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        from hmis_analytics import jobs

        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}")
        return 0

    from pyspark.sql import SparkSession

    from hmis_analytics import jobs
    from hmis_analytics.operators.checks import GateFailure
    from hmis_analytics.session import OUTPUT_DIR_CONF

    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"hmis-{args.command}").getOrCreate()
    try:
        if args.command == "build":
            from hmis_analytics.plans.warehouse import build_warehouse

            summary = build_warehouse(spark, args.data_dir, args.output_dir, args.max_quarantine_rate)
            for row in summary.collect():
                print(f"{row['dataset']}\t{row['rows']}")
            return 0
        if args.command == "load-json":
            from hmis_analytics.plans.json_load import load_json_exports

            print(f"fact_service_delivery\t{load_json_exports(spark, args.json_dir, args.output_dir).count()}")
            return 0
        if args.job not in _job_names():
            print(f"unknown job {args.job}", file=sys.stderr)
            return 1
        spark.conf.set(OUTPUT_DIR_CONF, f"{args.output_dir.rstrip('/')}/_work")
        result = getattr(jobs, args.job)(spark, args.data_dir)
        result.write.mode("overwrite").parquet(f"{args.output_dir.rstrip('/')}/{args.job}")
        return 0
    except GateFailure as failure:
        print(str(failure), file=sys.stderr)
        return 2
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
