"""Command-line interface. Each job is a subcommand that reads input paths and writes to a store."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from wardlens.catalog import discover_queries
from wardlens.models import scoring
from wardlens.operators.cleaning import BASIC, DISPLAY, FULL, RECENT, SIGNED
from wardlens.plans import corrections, csv_exports, quality, tables
from wardlens.plans.dashboards import (
    DASHBOARDS,
    Selections,
    write_adhoc_selection,
    write_dashboard,
)
from wardlens.plans.reports import REPORTS, write_report
from wardlens.schema import FILTERS_SCHEMA, SchemaError
from wardlens.session import build_session
from wardlens.sources import csv_folder
from wardlens.sources.exports import read_admissions
from wardlens.sources.feed import apply_new_files, read_feed, read_feed_stream
from wardlens.sources.store import Store
from wardlens.streaming import csv_arrivals, monitors, records

CLEANING_PROFILES = {
    "full": FULL,
    "basic": BASIC,
    "signed": SIGNED,
    "recent": RECENT,
    "display": DISPLAY,
}

FEED_STREAMS = {
    "clean-ingest": records.start_clean_ingest,
    "current-admissions": records.start_current_admissions,
    "scorecard": monitors.start_scorecard,
    "daily-trend": monitors.start_daily_trend,
    "readmission-windows": monitors.start_readmission_windows,
    "feed-quality": monitors.start_feed_quality,
}

MODELS = {
    "readmission": (scoring.train_readmission_risk, scoring.score_readmission_risk),
    "stay": (scoring.train_stay, scoring.score_stay),
    "cost": (scoring.train_cost, scoring.score_bills),
}

_ARGUMENTS = {
    "export": {"help": "an admissions export: Parquet, or CSV with a header"},
    "extract": {"help": "the second export"},
    "feed": {"help": "the Parquet file or folder of feed messages"},
    "filters": {"help": "the Parquet table of saved filters"},
    "folder": {"help": "a folder of delivered CSV exports"},
    "data_dir": {"help": "a dataset folder"},
    "stored": {"help": "the store of an earlier clean or dashboard job"},
    "values": {
        "type": json.loads,
        "help": """the chosen values by column, as JSON: {"treatment": ["Surgery", null]}""",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "keep admissions from this day on (YYYY-MM-DD)",
    },
    "opened": {
        "type": int,
        "help": "the saved filter whose rows and outliers are written",
    },
    "batches": {
        "type": int,
        "help": "the number of batches in which the feed is applied",
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
}


def clean(store: Store, kind: str, export: str, since: date | None = None) -> None:
    """Clean an export and write the result to the store."""
    rules = (
        replace(CLEANING_PROFILES[kind], since=since)
        if since
        else CLEANING_PROFILES[kind]
    )
    tables.materialize(
        read_admissions(store.spark, export, infer_schema=True), store, rules
    )


def report(store: Store, kind: str, export: str, since: date | None = None) -> None:
    """Write a report's tables and chart data."""
    report_spec = REPORTS[kind].since(since) if since else REPORTS[kind]
    write_report(
        read_admissions(store.spark, export, infer_schema=True), report_spec, store
    )


def dashboard(
    store: Store, kind: str, export: str, filters: str, opened: int | None = None
) -> None:
    """Write a dashboard's panels for every saved filter."""
    filters_df = store.spark.read.schema(FILTERS_SCHEMA).parquet(filters)
    raw_df = read_admissions(store.spark, export, infer_schema=True)
    write_dashboard(raw_df, filters_df, DASHBOARDS[kind], store, opened)


def choose(
    store: Store, kind: str, stored: str, values: Selections | None = None
) -> None:
    """Write a dashboard's panels and rows for an ad hoc filter on a stored clean table."""
    write_adhoc_selection(
        Store(store.spark, stored), DASHBOARDS[kind], values or {}, store
    )


def quarantine(store: Store, export: str) -> None:
    """Split an export into valid and quarantined rows."""
    quality.quarantine(read_admissions(store.spark, export), store)


def merge(store: Store, export: str, extract: str) -> None:
    """Merge two exports into one table of deduplicated admissions."""
    export_df, extract_df = (
        read_admissions(store.spark, path) for path in (export, extract)
    )
    store.replace("merged", tables.merge(export_df, extract_df))


def validate_csv(store: Store, folder: str) -> None:
    """Validate delivered CSV files and separate valid lines from invalid ones."""
    csv_exports.validate(csv_folder.read_lines(store.spark, [folder]), store)


def load_csv(store: Store, folder: str) -> None:
    """Incrementally load CSV files, skipping those already loaded."""
    csv_exports.load_all_new_files(folder, store)


def describe_csv(store: Store, folder: str) -> None:
    """Write summary statistics for every numeric column in a folder of CSV files."""
    store.replace("statistics", csv_exports.folder_statistics(store.spark, folder))


def upsert(
    store: Store, export: str, feed: str, batches: int = corrections.FEED_BATCHES
) -> None:
    """Upsert new feed files into the admissions table, which is initialised from the export."""
    corrections.start_admissions(read_admissions(store.spark, export), store)
    apply_new_files(feed, store, corrections.upsert_messages, batches)


def monthly(
    store: Store, export: str, feed: str, batches: int = corrections.FEED_BATCHES
) -> None:
    """Apply new feed files to the monthly outcomes table, which is initialised from the export."""
    corrections.start_monthly_outcomes(read_admissions(store.spark, export), store)
    apply_new_files(feed, store, corrections.refresh_months, batches)


def history(store: Store, feed: str) -> None:
    """Write the full version history of the admissions in the feed."""
    store.replace(
        "history", corrections.build_version_history(read_feed(store.spark, feed))
    )


def watch(store: Store, kind: str, feed: str, every: str | None = None) -> None:
    """Stream the feed into a live table."""
    FEED_STREAMS[kind](read_feed_stream(store.spark, feed), store, every).drained()


def watch_alerts(
    store: Store, feed: str, export: str, every: str | None = None
) -> None:
    """Stream the feed and keep length-of-stay outliers, using the export as the baseline."""
    baseline_df = read_admissions(store.spark, export)
    records.start_stay_alerts(
        read_feed_stream(store.spark, feed), baseline_df, store, every
    ).drained()


def watch_filters(
    store: Store, feed: str, filters: str, every: str | None = None
) -> None:
    """Stream the feed into summary metrics for every saved filter."""
    filters_df = store.spark.read.schema(FILTERS_SCHEMA).parquet(filters)
    monitors.start_filter_counts(
        read_feed_stream(store.spark, feed), filters_df, store, every
    ).drained()


def watch_csv(store: Store, folder: str, every: str | None = None) -> None:
    """Stream incoming CSV files into readmission rates per hospital."""
    csv_arrivals.start_csv_readmissions(folder, store, every).drained()


def train(store: Store, kind: str, export: str) -> None:
    """Fit a model to an export and save it."""
    train_fn, _ = MODELS[kind]
    train_fn(read_admissions(store.spark, export), store)


def score(store: Store, kind: str, feed: str) -> None:
    """Score the feed's messages with the model saved in the store."""
    _, score_fn = MODELS[kind]
    store.replace("scores", score_fn(read_feed(store.spark, feed), store))


def query(store: Store, kind: str, data_dir: str) -> None:
    """Run a catalog query on a dataset folder and store the result under the query's name."""
    store.replace(kind, discover_queries()[kind](store.spark, data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from job signatures. Parameters with defaults become options."""
    jobs: dict[Callable[..., None], Sequence[str]] = {
        clean: list(CLEANING_PROFILES),
        report: list(REPORTS),
        **dict.fromkeys((dashboard, choose), list(DASHBOARDS)),
        **dict.fromkeys((quarantine, merge, validate_csv, load_csv, describe_csv), ()),
        **dict.fromkeys((upsert, monthly, history), ()),
        watch: list(FEED_STREAMS),
        **dict.fromkeys((watch_alerts, watch_filters, watch_csv), ()),
        **dict.fromkeys((train, score), list(MODELS)),
        query: sorted(discover_queries()),
    }
    parser = argparse.ArgumentParser(
        "wardlens", description="Analyse hospital admission records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, kinds in jobs.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "kind":
                subparser.add_argument(
                    "kind", choices=kinds, metavar="kind", help=", ".join(kinds)
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
            else:
                option_kwargs = _ARGUMENTS[parameter.name] | {
                    "default": parameter.default
                }
                subparser.add_argument(f"--{parameter.name}", **option_kwargs)
        subparser.add_argument("store", help="the folder that holds the job's tables")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, then print each table in its store with its Parquet location."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    store = Store(spark or build_session(), arguments.pop("store"))
    try:
        job(store, **arguments)
    except SchemaError as error:
        parser.exit(1, f"wardlens: {error}\n")
    snapshot = store.snapshot()
    for table in snapshot.tables():
        folders = snapshot.folders(table)
        location = (
            f"{store.folder}/{folders[0]}"
            if len(folders) == 1
            else f"{len(folders)} folders"
        )
        print(f"{table}: {location}")
