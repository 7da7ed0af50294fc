"""Command-line interface. See ``python -m stallwatch --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from decimal import Decimal, InvalidOperation

from stallwatch.functions.tiers import DEFAULT_THRESHOLDS, Thresholds
from stallwatch.jobs.comparison import compare
from stallwatch.jobs.queries import TRADING_PERIOD
from stallwatch.jobs.scoring import report_on_exports, score_exports
from stallwatch.plans.queries import sql_over_raw_tables
from stallwatch.registry import PACKAGES, get_all_queries, discover_queries
from stallwatch.reports.health import Period, value_by_risk_tier
from stallwatch.session import build_session
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.release import Release
from stallwatch.sources.tables import FILE_FORMATS
from stallwatch.streaming.orders import ingest_order_files


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    """List all queries and what they return."""
    for package in PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name:<31} {inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    query = get_all_queries()[options.query]
    query_params = inspect.signature(query).parameters
    kwargs = _query_kwargs(options)
    if unsupported := kwargs.keys() - query_params.keys():
        raise SystemExit(
            f"{options.query} takes no {' and no '.join(sorted(unsupported))}"
        )

    spark = build_session()
    if "output_dir" in query_params:
        result = query(spark, options.data_dir, output_dir=options.output, **kwargs)
    else:
        result = query(spark, options.data_dir, **kwargs)
        if options.output:
            release = Release(spark, options.output, options.query)
            release.write(options.query, result)
            release.publish()
            result = release[options.query]
    result.show(options.rows, truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement over the raw tables and the staging, intermediate and mart views."""
    kwargs = {
        "statement": options.statement,
        "file_format": options.format,
        **_query_kwargs(options),
    }
    sql_over_raw_tables(build_session(), options.data_dir, **kwargs).show(
        options.rows, truncate=False
    )


def _score(options: argparse.Namespace) -> None:
    """Go from CSV exports to validated marts, resuming if an earlier run stopped."""
    market = score_exports(
        build_session(), options.input_dir, options.output_dir, **_query_kwargs(options)
    )
    value_by_risk_tier(market.mart_seller_risk).show()


def _report(options: argparse.Namespace) -> None:
    """Go from CSV exports to the snapshot and all report tables, under fixed names in <output_dir>/reports."""
    kwargs = {"period": TRADING_PERIOD} | _query_kwargs(options)
    report_on_exports(build_session(), options.input_dir, options.output_dir, **kwargs)[
        "platform_kpis"
    ].show()


def _compare(options: argparse.Namespace) -> None:
    """Compare two published snapshots, and write the rows that differ to <output_dir>/differences."""
    spark = build_session()
    old, new = (Release.at(spark, path) for path in (options.old, options.new))
    summary = compare(old, new, Release(spark, options.output_dir, "differences"))
    summary.show(options.rows, truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Ingest order exports as they arrive in a folder."""
    writer = ingest_order_files(
        Exports(build_session(), options.input_dir), options.output_dir
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _query_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Build query keyword arguments from the filters and thresholds given on the command line."""
    option_values = vars(options)
    filters = {
        name: option_values[name]
        for name in ("period", "category")
        if option_values.get(name) is not None
    }
    return filters | (
        {"thresholds": Thresholds(**dict(options.threshold))}
        if options.threshold
        else {}
    )


def _parse_period(setting: str) -> Period:
    try:
        start, end = (
            datetime.strptime(month, "%Y-%m").date() for month in setting.split(":")
        )
    except ValueError:
        raise argparse.ArgumentTypeError(
            "expected two months, such as 2018-01:2018-06"
        ) from None
    return Period(start, end)


def _parse_threshold(setting: str) -> tuple[str, int | Decimal]:
    name, _, value = setting.partition("=")
    defaults = asdict(DEFAULT_THRESHOLDS)
    try:
        return name, type(defaults[name])(value)
    except (KeyError, ValueError, InvalidOperation):
        raise argparse.ArgumentTypeError(
            f"expected NAME=NUMBER, with a name from {', '.join(defaults)}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallwatch", description="Seller risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def register(name: str, command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    register("list", _list)
    run_cmd = register("run", _run)
    sql_cmd = register("sql", _sql)
    compare_cmd = register("compare", _compare)
    score_cmd = register("score", _score)
    report_cmd = register("report", _report)
    ingest_cmd = register("ingest", _ingest)

    run_cmd.add_argument("query", choices=get_all_queries(), metavar="query")
    for cmd in (run_cmd, sql_cmd):
        cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output", help="a folder to keep the whole result, or the job's tables, in"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the raw tables"
    )
    for arg_name in ("old", "new", "output_dir"):
        compare_cmd.add_argument(arg_name)
    for cmd in (run_cmd, sql_cmd, compare_cmd):
        cmd.add_argument("--rows", type=int, default=40, help="how many rows to print")

    for cmd in (score_cmd, report_cmd, ingest_cmd):
        cmd.add_argument("input_dir")
        cmd.add_argument("output_dir")
    ingest_cmd.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )

    for cmd in (run_cmd, report_cmd):
        cmd.add_argument(
            "--period",
            type=_parse_period,
            help="first and last purchase month: 2018-01:2018-06",
        )
        cmd.add_argument("--category", help="the one category to list sellers of")
    for cmd in (run_cmd, sql_cmd, score_cmd, report_cmd):
        cmd.add_argument(
            "--threshold",
            type=_parse_threshold,
            action="append",
            default=[],
            help="a tier limit, such as high_score=2.8",
        )
    return parser
