"""Command line: ``python -m brokerstat {list,run,configured} ...``.

Examples::

    python -m brokerstat list
    python -m brokerstat run ingestion_report --data /data/metrics --show 21
    python -m brokerstat run hourly_topic_rollup --data /data/metrics --out /data/rollups/hourly
    python -m brokerstat configured --data /data/metrics --setting-id 1000

``configured`` runs one row of ``report_settings``: it validates the row, builds the report
and prints it or sends it to the row's output topic (Kafka settings from the environment).
"""

from __future__ import annotations

import argparse
import sys
import time

from brokerstat.jobs import JOBS
from brokerstat.plans.settings import run_configured_setting
from brokerstat.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="brokerstat")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the packaged jobs")
    run = sub.add_parser("run", help="run one packaged job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--out", default=None, help="also write the result as Parquet here")
    conf = sub.add_parser("configured", help="run one report_settings row")
    conf.add_argument("--data", required=True)
    conf.add_argument("--setting-id", type=int, required=True)
    conf.add_argument("--now", type=int, default=None, help="epoch seconds used when as_of is null")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = build_session(args.master)
    if args.command == "configured":
        now = args.now if args.now is not None else int(time.time())
        run_configured_setting(spark, args.data, args.setting_id, now)
        return 0
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
