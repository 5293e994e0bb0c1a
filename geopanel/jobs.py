"""Command-line entry to the stored jobs.

    python -m geopanel.jobs build-panel  --tables DIR --out PATH [--files-per-date N]
    python -m geopanel.jobs build-revised-panel --tables DIR --out PATH [--files-per-date N]
    python -m geopanel.jobs long-counts  --tables DIR --out PATH
    python -m geopanel.jobs count-history --tables DIR --out PATH
    python -m geopanel.jobs merge-revisions --tables DIR --out PATH [--unknown PATH]
    python -m geopanel.jobs quality      --tables DIR --report PATH --quarantine PATH
    python -m geopanel.jobs stream-revisions --tables DIR --state PATH --checkpoint PATH [--continuous]
    python -m geopanel.jobs stream-panel --tables DIR --panel PATH --state PATH --checkpoint PATH [--continuous]
    python -m geopanel.jobs query NAME   (--tables DIR | --panel PATH) --out PATH
    python -m geopanel.jobs import-csv   --csv DIR --tables DIR
    python -m geopanel.jobs report       [--csv DIR] --tables DIR --out PATH

``DIR`` holds the input tables as ``<name>.parquet``.  Every write replaces
its target; the streams resume from their checkpoint.
"""

from __future__ import annotations

import argparse
import importlib

from geopanel.session import get_session

QUERY_MODULES = ("panel", "rollups", "rates", "rankings", "growth", "exploratory", "spatial", "revisions", "quality",
                 "report", "spread", "surveillance")


def find_job(name: str):
    for module in QUERY_MODULES:
        mod = importlib.import_module(f"geopanel.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geopanel.jobs")
    parser.add_argument("command")
    parser.add_argument("name", nargs="?")
    parser.add_argument("--tables")
    for opt in ("--out", "--unknown", "--report", "--quarantine", "--state", "--checkpoint", "--panel", "--csv"):
        parser.add_argument(opt)
    parser.add_argument("--files-per-date", type=int)
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    if not args.tables and not (args.command == "query" and args.panel):
        parser.error("--tables is needed")
    spark = get_session("geopanel-" + args.command)

    from geopanel.sources.sinks import write_table
    if args.command == "build-panel":
        from geopanel.plans.panel import build_panel
        write_table(build_panel(spark, args.tables), args.out, ["date"], args.files_per_date)
    elif args.command == "build-revised-panel":
        from geopanel.plans.revisions import panel_with_revisions
        write_table(panel_with_revisions(spark, args.tables), args.out, ["date"], args.files_per_date)
    elif args.command == "import-csv":
        from geopanel.sources.tables import import_csv
        import_csv(spark, args.csv, args.tables)
    elif args.command == "report":
        from geopanel.plans.report import publish_report
        if args.csv:
            from geopanel.sources.tables import import_csv
            import_csv(spark, args.csv, args.tables)
        publish_report(spark, args.tables, args.out)
    elif args.command == "long-counts":
        from geopanel.plans.panel import long_counts
        write_table(long_counts(spark, args.tables), args.out, ["measure", "date"], args.files_per_date)
    elif args.command == "count-history":
        from geopanel.plans.revisions import count_history
        write_table(count_history(spark, args.tables), args.out, ["measure", "date"], args.files_per_date)
    elif args.command == "merge-revisions":
        from geopanel.plans.revisions import merge_revisions_into
        n = merge_revisions_into(spark, args.tables, args.out, args.unknown)
        print(f"corrections of unknown locations: {n}")
    elif args.command == "quality":
        from geopanel.plans.quality import write_feed_quality
        write_feed_quality(spark, args.tables, args.report, args.quarantine)
    elif args.command == "stream-revisions":
        from geopanel.sources.tables import table_path
        from geopanel.streaming.revisions import keep_latest_revisions
        q = keep_latest_revisions(spark, table_path(args.tables, "count_revisions"), args.state,
                                  args.checkpoint, trigger_once=not args.continuous)
        if args.continuous:
            q.awaitTermination()
    elif args.command == "stream-panel":
        from geopanel.streaming.revisions import keep_panel_with_revisions
        q = keep_panel_with_revisions(spark, args.tables, args.panel, args.state, args.checkpoint,
                                      trigger_once=not args.continuous)
        if args.continuous:
            q.awaitTermination()
    elif args.command == "query":
        from geopanel.plans.panel import StoredPanel
        source = StoredPanel(args.panel) if args.panel else args.tables
        write_table(find_job(args.name)(spark, source), args.out)
    else:
        raise SystemExit(f"unknown command {args.command!r}")


if __name__ == "__main__":
    main()
