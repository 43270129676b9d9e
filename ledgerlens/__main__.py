"""Command line: python -m ledgerlens <command> ... (or spark-submit this file).

Commands:
  daily-run   --payments PATH --out DIR        cells, anomalies and drill-down
  backfill    --payments PATH --out PATH       daily metrics month by month, restartable
  merge       --payments PATH --out DIR --cutoff ISO
                                               refresh stored daily metrics and anomalies
                                               with rows received at or after the cutoff
  validate    --payments PATH --out DIR        valid rows and quarantine
  dedupe      --payments PATH --out PATH       first delivery of each payment
  by-month    --payments PATH --out PATH       payments laid out by UTC event month
  outdated    --out DIR [--keep-hours N]       list the folders of replaced table versions,
                                               for your own tools to delete
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("ledgerlens").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["daily-run", "backfill", "merge", "validate", "dedupe", "by-month", "outdated"])
    parser.add_argument("--payments")
    parser.add_argument("--out", required=True)
    parser.add_argument("--cutoff")
    parser.add_argument("--keep-hours", type=float, default=24)
    args = parser.parse_args(argv)

    from ledgerlens.plans import batch
    from ledgerlens.sources import outdated_versions, read_payments

    spark = _session()
    if args.command == "outdated":
        for table in (batch.DAILY_METRICS_TABLE, batch.ANOMALIES_TABLE, batch.DRILLDOWN_TABLE, batch.REPORT_TABLE):
            for folder in outdated_versions(spark, f"{args.out.rstrip('/')}/{table}", dt.timedelta(hours=args.keep_hours)):
                print(folder)
        return 0
    if not args.payments:
        parser.error("--payments is required")
    if args.command == "daily-run":
        batch.daily_anomaly_run(spark, args.payments, args.out)
    elif args.command == "backfill":
        batch.backfill_daily_metrics(spark, args.payments, args.out, on_unit_done=lambda unit: print("done", unit))
    elif args.command == "merge":
        if not args.cutoff:
            parser.error("--cutoff is required")
        cutoff = dt.datetime.fromisoformat(args.cutoff)
        cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
        out = args.out.rstrip("/")
        batch.anomalies_merge(
            spark, read_payments(spark, args.payments), f"{out}/{batch.DAILY_METRICS_TABLE}",
            f"{out}/{batch.ANOMALIES_TABLE}", cutoff,
        )
    elif args.command == "validate":
        batch.validate_payments(spark, args.payments, args.out)
    elif args.command == "dedupe":
        batch.deduplicate_payments(spark, args.payments, args.out)
    elif args.command == "by-month":
        batch.partition_payments_by_month(spark, args.payments, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
