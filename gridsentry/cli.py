"""Command line: run a query or an hourly job against a data folder.

    python -m gridsentry.cli list
    python -m gridsentry.cli query discrepancy_alerts --data /data/telemetry --out /out/alerts
    python -m gridsentry.cli discrepancy-report --data /data/telemetry --out /out/reports
    python -m gridsentry.cli stuck-report --data /data/telemetry --out /out/reports
    python -m gridsentry.cli gap-job --data /data/telemetry --log /state/sent --status /state/status
    python -m gridsentry.cli hourly-run --data /data/telemetry --store /state/clean

``--as-of`` defaults to the current time. The session takes
its master and settings from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from gridsentry.catalog import JOBS
from gridsentry.plans import hourly_run, runners
from gridsentry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridsentry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query and write its result as Parquet")
    q.add_argument("name", choices=sorted(JOBS))
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    numbers = lambda text: tuple(int(n) for n in text.split(","))
    for name, hours in {"discrepancy-report": (3,), "stuck-report": (4,)}.items():
        r = sub.add_parser(name)
        r.add_argument("--data", required=True)
        r.add_argument("--out", required=True)
        r.add_argument("--as-of", help="run time; default now")
        r.add_argument("--hours", type=numbers, default=hours, help="lengths of the window, comma-separated")
        if name == "stuck-report":
            r.add_argument("--min-repeats", type=numbers, default=(4,), help="shortest runs, comma-separated")
        else:
            r.add_argument("--thresholds", type=numbers, default=(15,), help="percentages, comma-separated")
            r.add_argument("--funcs", default="median", help="comma-separated, e.g. median,max")
            r.add_argument("--evidence", help="folder for all evidence rows (replaced each run)")
    h = sub.add_parser("hourly-run", help="load new readings, run all detectors and print the number of alerts")
    h.add_argument("--data", required=True)
    h.add_argument("--store", required=True, help="folder of the clean store")
    h.add_argument("--as-of", help="run time; default now")
    g = sub.add_parser("gap-job")
    g.add_argument("--data", required=True)
    g.add_argument("--log", required=True)
    g.add_argument("--status", required=True)
    g.add_argument("--as-of", help="run time; default now")
    g.add_argument("--ids", help="comma-separated station ids; default all")
    g.add_argument("--max-emails", type=int)
    g.add_argument("--dry-run", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = build_session()
    if args.command != "query" and args.as_of is None:
        # Silence and look-back count from now, so that a full outage is noticed too.
        args.as_of = dt.datetime.now().isoformat(sep=" ", timespec="seconds")
    if args.command == "query":
        JOBS[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "discrepancy-report":
        run = runners.discrepancy_report(
            spark,
            args.data,
            args.out,
            args.as_of,
            args.thresholds,
            args.hours,
            tuple(args.funcs.split(",")),
            args.evidence,
        )
        print(run.summary_csv or "no alert")
    elif args.command == "stuck-report":
        run = runners.stuck_report(spark, args.data, args.out, args.as_of, args.hours, args.min_repeats)
        print(run.summary_csv or "no alert")
    elif args.command == "hourly-run":
        print(f"{hourly_run.hourly_alert_run(spark, args.data, args.store, args.as_of).count()} alerts")
    else:
        ids = args.ids.split(",") if args.ids else None
        run = runners.data_gap_run(
            spark, args.data, args.log, args.status, args.as_of, ids, args.max_emails, args.dry_run
        )
        print(f"{run.sent.count()} alerts sent")
    return 0


if __name__ == "__main__":
    sys.exit(main())
