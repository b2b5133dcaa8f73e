"""Command-line interface: `python -m tickerloom {ingest,import,stream,run,list}`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import Any

import yaml
from pyspark.errors import AnalysisException

from tickerloom.ingest import Registry, filings_source, ingest, news_source, rss_source
from tickerloom.ingest.extras import OPTIONAL_SOURCES
from tickerloom.ingest.imports import (
    import_filing_tree,
    import_pages,
    import_price_histories,
)
from tickerloom.ingest.runner import DEFAULT_SOURCES
from tickerloom.lake import Lake
from tickerloom.operators.articles import ENTRIES_PER_FEED
from tickerloom.operators.filings import FILINGS_PER_FORM
from tickerloom.operators.lenient_feeds import parse_feed_entries
from tickerloom.plans.catalog import discover_jobs
from tickerloom.session import build_session
from tickerloom.sources.tickers import read_ticker_config
from tickerloom.streaming.catalog import STREAMS, run_stream

_IMPORTERS = {
    "filings": import_filing_tree,
    "prices": import_price_histories,
    "pages": import_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"tickerloom: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing", required=True, help="folder of the landed inputs"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the written tables"
    )
    common_parser.add_argument(
        "--config", help="YAML file whose `tickers` replace the watchlist table"
    )
    common_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC day or time at which an undated filing tree was fetched; now by default",
    )

    settings_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    settings_parser.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="tickerloom")
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[common_parser], help="merge landed data into tables"
    )
    ingest_parser.add_argument(
        "--sources",
        nargs="+",
        default=DEFAULT_SOURCES,
        metavar="NAME",
        help="any of Stock, RSS, SEC, Officers, Actions, Quotes and Requests; by default SEC",
    )
    ingest_parser.add_argument(
        "--daily", action="store_true", help="go run by run and resume after a stop"
    )
    ingest_parser.add_argument(
        "--until", type=date.fromisoformat, help="last run to apply; implies --daily"
    )
    ingest_parser.add_argument("--entries-per-feed", type=int, default=ENTRIES_PER_FEED)
    ingest_parser.add_argument("--filings-per-form", type=int, default=FILINGS_PER_FORM)
    ingest_parser.add_argument(
        "--mend-filings", action="store_true", help="cut out binary attachments"
    )
    ingest_parser.add_argument(
        "--feeds",
        choices=("entries", "rss", "any"),
        default="entries",
        help="read news from parsed entries, from raw RSS or from raw feeds of any format",
    )
    ingest_parser.set_defaults(command=_cmd_ingest)

    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="take in another tool's folder"
    )
    import_parser.add_argument(
        "kind", choices=_IMPORTERS, help="a filing tree, CSV prices or raw pages"
    )
    import_parser.add_argument("folder")
    import_parser.set_defaults(command=_cmd_import)

    stream_parser = subparsers.add_parser(
        "stream", parents=[settings_parser], help="process newly landed files"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(command=_cmd_stream)

    run_parser = subparsers.add_parser(
        "run", parents=[settings_parser], help="run one job and show or save it"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--output", help="new folder for the result as Parquet")
    run_parser.set_defaults(command=_cmd_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, yaml.safe_load(value)


def _validate_settings(options: argparse.Namespace, job: Callable) -> dict[str, Any]:
    """Validate the --set names against the job's optional parameters and return the settings."""
    parameters = inspect.signature(job).parameters.values()
    allowed_names = [
        param.name for param in parameters if param.default is not param.empty
    ]
    if any(name not in allowed_names for name, _ in options.set):
        raise ValueError(
            f"{options.job} takes these settings: {', '.join(allowed_names) or 'none'}"
        )
    return dict(options.set)


def _open_lake(options: argparse.Namespace) -> Lake:
    lake = Lake(build_session(), options.landing, options.warehouse)
    if options.run_time:
        lake = replace(lake, run_time=options.run_time)
    if options.config:
        return lake.using(watchlist=read_ticker_config(lake.spark, options.config))
    return lake


def _cmd_ingest(options: argparse.Namespace) -> None:
    news_sources = {
        "entries": news_source(options.entries_per_feed),
        "rss": rss_source(options.entries_per_feed),
        "any": rss_source(options.entries_per_feed, parse_feed_entries),
    }
    filings = filings_source(options.filings_per_form, mend=options.mend_filings)
    registry = Registry().register(
        news_sources[options.feeds], filings, *OPTIONAL_SOURCES
    )
    lake = _open_lake(options)
    daily = options.daily or options.until is not None
    for summary in ingest(
        lake, options.sources, registry, daily=daily, until=options.until
    ):
        print(json.dumps(asdict(summary), default=str))


def _cmd_import(options: argparse.Namespace) -> None:
    _IMPORTERS[options.kind](_open_lake(options), options.folder).show(truncate=60)


def _cmd_stream(options: argparse.Namespace) -> None:
    settings = _validate_settings(options, STREAMS[options.job][0])
    table_df = run_stream(
        _open_lake(options), options.job, options.files_per_batch, **settings
    )
    print(json.dumps({"job": options.job, "table_rows": table_df.count()}))


def _cmd_run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    settings = _validate_settings(options, job)
    lake = _open_lake(options)
    result_df = job(lake.spark, lake, **settings)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _cmd_list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print("\n".join(f"{name:28}{summaries[name]}" for name in sorted(summaries)))
