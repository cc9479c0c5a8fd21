"""Command line: ``python -m gridshare <command> ...``.

Commands
  build   ROOT OUT [--seasons 2023 2024]   compute, check and store the share tables
  report  ROOT OUT [--metric M --weeks LO HI --store STORE --team T --season S]
                                           write the chart-ready report tables, from stored shares if given
  week    ROOT STORE                       the weekly run: quarantine, merge plays, check and publish shares
  fetch   OUT --season 2024 [--feeds charts plays --run 7 --options transport=files path=DIR]
                                           fetch feeds page by page; started again, it goes on where it stopped
  feeds   ROOT OUT [--seasons 2023 2024]   charting share tables from landed feed responses
  ingest  ROOT OUT                         land the objects of complete feed runs
  analytics STORE OUT                      league analytics from the stored share tables
"""

from __future__ import annotations

import argparse
import os
import uuid

from gridshare.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridshare")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    build.add_argument("root")
    build.add_argument("out")
    build.add_argument("--seasons", type=int, nargs="*")
    report = sub.add_parser("report")
    report.add_argument("root")
    report.add_argument("out")
    report.add_argument("--metric", default="Air Yards")
    report.add_argument("--weeks", type=int, nargs=2, default=(1, 18))
    report.add_argument("--store")
    report.add_argument("--team")
    report.add_argument("--season", type=int)
    week = sub.add_parser("week")
    week.add_argument("root")
    week.add_argument("store")
    fetch = sub.add_parser("fetch")
    fetch.add_argument("out")
    fetch.add_argument("--season", type=int, required=True)
    fetch.add_argument("--feeds", nargs="+", default=["charts", "plays", "participation"])
    fetch.add_argument("--run", type=int, default=0)
    fetch.add_argument("--options", nargs="*", default=[])
    feeds = sub.add_parser("feeds")
    feeds.add_argument("root")
    feeds.add_argument("out")
    feeds.add_argument("--seasons", type=int, nargs="*")
    ingest = sub.add_parser("ingest")
    ingest.add_argument("root")
    ingest.add_argument("out")
    analytics = sub.add_parser("analytics")
    analytics.add_argument("store")
    analytics.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        from gridshare.plans.build import run_build
        run_build(spark, args.root, args.out, args.seasons)
    elif args.command == "report":
        from gridshare.plans import reports
        from gridshare.plans.shares import metric_shares, store_share_tables
        from gridshare.session import job_dir
        from gridshare.sources.tables import Tables
        lo, hi = args.weeks
        tables = Tables(spark, args.root)
        store = args.store
        if store is None:  # the plays are read once for all reports
            store = job_dir(spark, "report-shares", uuid.uuid4().hex)
            store_share_tables(metric_shares(tables, args.metric), store)
        rows = reports.stored_report_rows(spark, store, args.metric, lo, hi, args.team, args.season)
        jobs = {
            "team_report": reports.with_team_report(rows, tables.teams, reports.results_of(tables.schedule)),
            "chart_series": reports.chart_series_of(rows, tables.teams, args.metric, lo, hi),
            "chart_summary": reports.chart_summary_of(rows, tables.teams),
            "week_annotations": reports.week_annotations(spark, args.root),
        }
        for name, df in jobs.items():
            (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(os.path.join(args.out, name)))
    elif args.command == "analytics":
        from gridshare.plans import analytics as jobs
        from gridshare.plans.shares import read_share_tables
        stored = read_share_tables(spark, args.store)
        tvl = jobs.team_vs_league_of(stored)
        derived = {
            "league_average_shares": jobs.league_average_shares_of(stored),
            "team_vs_league": tvl,
            "season_trend": jobs.season_trend_of(tvl),
            "category_leaders": jobs.category_leaders_of(tvl),
            "share_intervals": jobs.share_intervals_of(tvl),
            "rolling_shares": jobs.rolling_shares_of(stored),
            "week_over_week_change": jobs.week_over_week_change_of(stored),
            "weekly_share_rank": jobs.weekly_share_rank_of(stored),
        }
        for name, df in derived.items():
            (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(os.path.join(args.out, name)))
    elif args.command == "week":
        from gridshare.plans.weekly import run_week
        run_week(spark, args.root, args.store)
    elif args.command == "fetch":
        from gridshare.sources.feed_sessions import LiveFeed, land_responses, landed_responses, stopped_runs
        runs = spark.createDataFrame([(args.run + i, feed, args.season, 0) for i, feed in enumerate(args.feeds)],
                                     "run_id bigint, feed string, season int, start bigint")
        service = LiveFeed(**dict(option.split("=", 1) for option in args.options))
        land_responses(spark, service, runs, args.out, resume_stopped=True)
        stopped_runs(landed_responses(spark, args.out).read()).show(truncate=False)
    elif args.command == "feeds":
        from gridshare.plans.feed_build import run_feed_build
        from gridshare.sources.tables import Tables
        run_feed_build(spark, Tables(spark, args.root).feed_pages, args.out, args.seasons).show(truncate=False)
    elif args.command == "ingest":
        from gridshare.plans.feeds import complete_objects, land_objects
        from gridshare.sources.tables import Tables
        land_objects(complete_objects(Tables(spark, args.root).feed_pages), args.out)


if __name__ == "__main__":
    main()
