"""Command line: run the load, any job, or the streaming ingest.

Examples::

    python -m statstar.plans.cli list
    python -m statstar.plans.cli load --tables /data/indicators --out /warehouse/indicators
    python -m statstar.plans.cli load --tables /data/indicators --csv /deliveries --out /warehouse/indicators
    python -m statstar.plans.cli run period_change --tables /data/indicators --out /reports/pc
    python -m statstar.plans.cli run period_change --star /warehouse/indicators
    python -m statstar.plans.cli ingest-stream --landing /landing --tables /data/indicators \\
        --out /warehouse/stream

``run`` writes the job's result as Parquet to ``--out`` (or shows the first
rows when no output is given).  With ``--star`` a report runs on the
committed star stored at that location instead of deriving it from the
input tables.  Spark settings come from ``spark-submit`` or
the environment; the library defaults are applied on top.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from statstar.plans import jobs
from statstar.plans.load import load_star, load_star_csv
from statstar.plans.reports import run_report
from statstar.session import build_session
from statstar.sources.star_store import read_star
from statstar.sources.tables import load_tables, read_table
from statstar.streaming.feed_stream import StreamPaths, run_feed_ingest


def job_names() -> list[str]:
    """Names of the runnable jobs (functions of a session and a tables folder)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")

    load = sub.add_parser("load", help="build, validate and commit the star schema")
    load.add_argument("--tables", required=True, help="folder with the input Parquet tables")
    load.add_argument("--csv", nargs="+", help="read the feed from these CSV files or folders instead")
    load.add_argument("--out", required=True, help="star location (versions are kept under it)")

    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with the input Parquet tables")
    source.add_argument("--star", help="location of a star committed by a load")
    run.add_argument("--out", help="write the result here as Parquet")

    stream = sub.add_parser("ingest-stream", help="ingest delivered Parquet files once and stop")
    stream.add_argument("--landing", required=True, help="folder (or glob) the deliveries land in")
    stream.add_argument("--tables", required=True, help="folder with indicator_catalog and a feed sample")
    stream.add_argument("--out", required=True, help="folder for facts, quarantine and checkpoints")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(app_name=f"statstar-{args.command}")
    if args.command == "load":
        if args.csv:
            result = load_star_csv(spark, args.csv, args.tables, args.out)
        else:
            result = load_star(load_tables(spark, args.tables), args.out)
        print(f"committed version {result.version} under {result.location}")
        result.report.show(1000, truncate=False)
    elif args.command == "run":
        if args.star:
            df = run_report(args.job, read_star(spark, args.star))
        else:
            df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        feed = read_table(spark, args.tables, "indicator_feed")
        catalog = read_table(spark, args.tables, "indicator_catalog")
        run_feed_ingest(spark, args.landing, feed.schema, catalog, StreamPaths.under(args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
