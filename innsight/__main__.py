"""Run one job from the command line.

    python -m innsight missing_ota_custom /data/marketing --months 2024-01,2024-03 \
        --sources "Roomseeker TravelAds" --report-root /reports

Under ``spark-submit`` the cluster's session is used; otherwise a local one.
Prints the job's row total and its first rows; report and output folders are
written when given.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from datetime import date

from pyspark.sql import SparkSession

from innsight.plans import forecast_run, forecasts, insights, jobs

OPTIONAL = {"as_of", "months", "sources", "hotel_codes", "website_channels", "report_root", "out_dir", "report_path"}


def available_jobs() -> dict:
    found = {}
    for module in (jobs, forecasts, forecast_run, insights):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ \
                    and not name.startswith("_"):
                sig = inspect.signature(fn)
                returns_pair = str(sig.return_annotation).startswith("tuple")
                if list(sig.parameters)[:2] == ["spark", "root"] and not returns_pair:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="innsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("tables", help="folder holding <table>.parquet for each table")
    parser.add_argument("--as-of", type=date.fromisoformat)
    parser.add_argument("--months", help="comma-separated YYYY-MM list")
    parser.add_argument("--sources", help="semicolon-separated ad products")
    parser.add_argument("--hotel-codes", help="comma-separated hotel codes")
    parser.add_argument("--website-channels", help="semicolon-separated booking channels that stand for the website")
    parser.add_argument("--report-root")
    parser.add_argument("--report-path")
    parser.add_argument("--out-dir")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    given = {
        "as_of": args.as_of,
        "months": args.months.split(",") if args.months else None,
        "sources": args.sources.split(";") if args.sources is not None else None,
        "hotel_codes": args.hotel_codes.split(",") if args.hotel_codes else None,
        "website_channels": args.website_channels.split(";") if args.website_channels else None,
        "report_root": args.report_root, "report_path": args.report_path,
        "out_dir": args.out_dir,
    }
    fn = found[args.job]
    accepted = inspect.signature(fn).parameters
    takes_any = any(p.kind is inspect.Parameter.VAR_KEYWORD for p in accepted.values())
    kwargs = {k: v for k, v in given.items()
              if v is not None and k in OPTIONAL and (k in accepted or takes_any)}

    spark = SparkSession.builder.appName(f"innsight {args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    print(f"{args.job}: {result.count()} rows")
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
