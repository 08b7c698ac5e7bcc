"""Command-line interface: `python -m feedlake COMMAND`, or `spark-submit feedlake/__main__.py COMMAND` on a cluster."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.reports import detail_report, overview_report
from feedlake.functions.columns import as_column, string_columns
from feedlake.functions.text import has_phrase
from feedlake.operators.facets import facet_values, facet_words
from feedlake.operators.pagination import MAX_PAGE_LIMIT, PageRequest, take_pages
from feedlake.operators.search import in_range
from feedlake.plans.catalog import discover_jobs
from feedlake.recall import active
from feedlake.session import get_session
from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import SOURCE_FORMATS
from feedlake.sources.remote import RemoteFeed
from feedlake.streaming.landing import LandingZone
from feedlake.streaming.table_sync import sync_stream
from feedlake.sync.changes import commit_changes
from feedlake.sync.landed import SyncResult, sync
from feedlake.sync.live import FeedUnavailable, sync_live
from feedlake.sync.settings import DEFAULT_MAX_RECORDS, INCREMENTAL, MODES, SyncSettings
from feedlake.sync.store import BOOKKEEPING_COLUMNS, RecallStore, scan_table

_CHANGE_LOGS = ("deliveries", "updates", "deletes")
_REPORTS = {"overview": overview_report, "detail": detail_report}


def _print_state(arguments: argparse.Namespace, **outcome: object) -> None:
    state = RecallStore(get_session(), arguments.target).state.to_dict()
    print(
        json.dumps(
            outcome
            | {
                name: state[name]
                for name in ("last_sync_date", "total_processed", "last_cursor")
            }
        )
    )


def _print_result(result: SyncResult, arguments: argparse.Namespace) -> None:
    counts = {
        name: getattr(result.load, name)
        for name in ("pages", "loaded", "skipped", "quarantined", "new_fields")
    }
    _print_state(arguments, finished=result.finished, **counts)
    if not result.finished:
        print(
            f"The budget of {arguments.max_records} records cut this run short; run it again.",
            file=sys.stderr,
        )


def _get_feed_layout(arguments: argparse.Namespace) -> FeedLayout | None:
    if (arguments.key is None) != (arguments.cursor_field is None):
        raise ValueError("Give both --key and --cursor-field, or neither")
    return (
        None
        if arguments.key is None
        else FeedLayout(arguments.key, arguments.cursor_field)
    )


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)


def _adopt(arguments: argparse.Namespace) -> None:
    """Start a target from an existing flat Parquet table."""
    RecallStore(
        get_session(), arguments.target, _get_feed_layout(arguments)
    ).start_from(arguments.table, arguments.cursor)
    _print_state(arguments)


def _sync(arguments: argparse.Namespace) -> None:
    """Merge landed pages into the recall table."""
    settings = SyncSettings(arguments.mode, arguments.max_records)
    result = sync(
        get_session(),
        arguments.source,
        arguments.target,
        settings,
        arguments.format,
        _get_feed_layout(arguments),
    )
    _print_result(result, arguments)


def _sync_live(arguments: argparse.Namespace) -> None:
    """Fetch pages from the remote feed and merge them."""
    settings = SyncSettings(arguments.mode, arguments.max_records, arguments.page_limit)
    feed = RemoteFeed(
        arguments.url, arguments.api_key_file.read_text(encoding="utf-8").strip()
    )
    _print_result(
        sync_live(
            get_session(),
            feed,
            arguments.target,
            settings,
            layout=_get_feed_layout(arguments),
        ),
        arguments,
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Merge the page files that have landed since the last call."""
    landing_zone = LandingZone(
        arguments.source, arguments.files_per_batch, poll_seconds=arguments.poll_seconds
    )
    sync_stream(
        get_session(),
        landing_zone,
        arguments.target,
        arguments.format,
        _get_feed_layout(arguments),
    )
    _print_state(arguments)


def _apply(arguments: argparse.Namespace) -> None:
    """Apply deliveries, cell updates and deletes to the recall table, in time order."""
    spark = get_session()
    change_logs = {
        name: spark.read.parquet(path)
        for name in _CHANGE_LOGS
        if (path := getattr(arguments, name))
    }
    commit_changes(RecallStore(spark, arguments.target), **change_logs)


def _locate(arguments: argparse.Namespace) -> None:
    """Print the plain Parquet folder that holds the table's current version."""
    print(RecallStore(get_session(), arguments.target).recalls.location())


def _report(arguments: argparse.Namespace) -> None:
    """Report on a synced table."""
    report = _REPORTS[arguments.report](scan_table(get_session(), arguments.table))
    _write_or_show(report.orderBy("section", "position"), arguments)


def _read_matching_rows(arguments: argparse.Namespace, *extra_fields: str) -> DataFrame:
    """Read the non-deleted rows of --table that satisfy all --match, --exact and --range filters."""
    df = active(scan_table(get_session(), arguments.table)).drop(*BOOKKEEPING_COLUMNS)
    fields = {
        *extra_fields,
        *(field for field, *_ in arguments.match + arguments.exact + arguments.range),
    }
    if unknown_fields := fields - set(string_columns(df)):
        raise ValueError(f"The table has no text column {min(unknown_fields)}")
    for field, phrase in arguments.match:
        df = df.filter(has_phrase(field, phrase))
    for field, value in arguments.exact:
        df = df.filter(as_column(field) == value)
    for field, *bounds in arguments.range:
        df = df.filter(
            in_range(
                as_column(field), *(None if bound == "*" else bound for bound in bounds)
            )
        )
    return df


def _search(arguments: argparse.Namespace) -> None:
    """Show one page of the rows of a synced table that meet some conditions, with their total."""
    key = RecallStore(get_session(), arguments.table).state.layout.key
    page = take_pages(
        _read_matching_rows(arguments),
        key,
        [PageRequest(arguments.skip, arguments.limit)],
    )
    projected = (
        page.select("result_offset", "total", *map(as_column, arguments.show))
        if arguments.show
        else page
    )
    _write_or_show(projected.drop("request").orderBy("result_offset"), arguments)


def _facet(arguments: argparse.Namespace) -> None:
    """Count the rows of a synced table that meet some conditions per value or word of a field."""
    facet_func = facet_words if arguments.by == "word" else facet_values
    counts = facet_func(
        _read_matching_rows(arguments, arguments.field), [arguments.field]
    )
    _write_or_show(
        counts.select("term", "count").orderBy(F.desc("count"), "term"), arguments
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run a named job on a data folder."""
    _write_or_show(
        discover_jobs()[arguments.job](get_session(), arguments.data), arguments
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__}")


def _parse_record_budget(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    target, layout, source, settings, table, filters, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    target.add_argument(
        "--target",
        required=True,
        help="folder for the table, its state and the quarantine",
    )
    layout.add_argument(
        "--key",
        help="for a new target of other records than recalls: the field that identifies one",
    )
    layout.add_argument(
        "--cursor-field",
        help="with --key: the field with the YYYYMMDD day that the cursor follows",
    )
    source.add_argument("--source", required=True, help="where the pages have landed")
    source.add_argument(
        "--format",
        choices=SOURCE_FORMATS,
        default="parquet",
        help="a request log, or a file per page",
    )
    settings.add_argument("--mode", choices=MODES, default=INCREMENTAL)
    settings.add_argument(
        "--max-records",
        type=_parse_record_budget,
        default=DEFAULT_MAX_RECORDS,
        help="budget per run, or 'all'",
    )
    table.add_argument(
        "--table", required=True, help="a sync's target folder, or plain Parquet"
    )
    for option, metavars, help_text in (
        ("--match", ("FIELD", "PHRASE"), "the field has these words in a row"),
        ("--exact", ("FIELD", "VALUE"), "the field is this value"),
        (
            "--range",
            ("FIELD", "LOW", "HIGH"),
            "the field lies between inclusive ends, of which * is open",
        ),
    ):
        filters.add_argument(
            option,
            nargs=len(metavars),
            metavar=metavars,
            action="append",
            default=[],
            help=help_text,
        )
    output.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=200, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(prog="feedlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        return subparser

    adopt = add_command("adopt", _adopt, target, layout)
    adopt.add_argument("--table", required=True)
    adopt.add_argument(
        "--cursor",
        type=date.fromisoformat,
        help="the day up to which the table is synced",
    )
    add_command("sync", _sync, source, target, layout, settings)
    live = add_command("sync-live", _sync_live, target, layout, settings)
    live.add_argument("--url", required=True)
    live.add_argument("--api-key-file", required=True, type=Path)
    live.add_argument("--page-limit", type=int, default=MAX_PAGE_LIMIT)
    stream = add_command("stream", _stream, source, target, layout)
    stream.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch
    )
    stream.add_argument(
        "--poll-seconds",
        type=int,
        help="keep running, and look for new files this often",
    )
    apply = add_command("apply", _apply, target)
    for log_name in _CHANGE_LOGS:
        apply.add_argument(f"--{log_name}", metavar="PARQUET")
    add_command("locate", _locate, target)
    report = add_command("report", _report, table, output)
    report.add_argument("report", choices=_REPORTS)
    search = add_command("search", _search, table, filters, output)
    search.add_argument("--skip", type=int, default=0)
    search.add_argument(
        "--limit",
        type=int,
        default=20,
        help=f"rows on the page, at most {MAX_PAGE_LIMIT}",
    )
    search.add_argument(
        "--show", nargs="+", metavar="COLUMN", help="the columns to show instead of all"
    )
    facet = add_command("facet", _facet, table, filters, output)
    facet.add_argument("field")
    facet.add_argument("--by", choices=("value", "word"), default="value")
    run = add_command("run", _run, output)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    add_command("jobs", _jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except (ValueError, OSError, AnalysisException, FeedUnavailable) as error:
        parser.exit(1, f"feedlake: {error}\n")
