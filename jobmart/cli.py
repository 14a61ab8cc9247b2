"""Run a job, a stream or a query: `python -m jobmart COMMAND --data FOLDER --output FOLDER`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart import queries
from jobmart.plans import (
    archive,
    catalog,
    chains,
    collect,
    crawl,
    enrich,
    exports,
    history,
    load,
    report,
    snapshots,
    upsert,
)
from jobmart.session import build_session
from jobmart.sources.files import FORMAT_OPTIONS, write_files
from jobmart.sources.posting_csv import read_posting_files
from jobmart.sources.store_csv import read_store_files
from jobmart.sources.tables import (
    read_for_parsing,
    read_optional_table,
    read_table,
    stream_table,
)
from jobmart.streaming import ingest, monitors

BATCH_JOBS = {
    "collect": collect.collect,
    "enrich": enrich.enrich,
    "crawl": crawl.crawl,
    "report": report.report,
    "chain": chains.collect_enrich_report,
    "catalog": catalog.publish_catalog,
    "load": load.load_postings,
    "archive": archive.archive,
    "snapshots": snapshots.snapshot_cards,
    "quarantine": enrich.quarantine_details,
    "upsert": upsert.upsert,
    "history": history.record_history,
    "export-csv": exports.export_csv,
    "export-json": exports.export_json,
    "export-categories": exports.export_by_category,
}
STREAM_JOBS = {
    "stream-pages": ingest.ingest_pages,
    "stream-records": ingest.upsert_records,
    "stream-pairs": monitors.pair_cards_with_details,
    "stream-health": monitors.watch_crawl_health,
    "stream-pay": monitors.track_industry_pay,
}

# Maps each job parameter to its input table.
_INPUT_TABLES = {
    "runs": "crawl_runs",
    "list_pages": "list_pages",
    "detail_pages": "detail_pages",
    "cards": "job_cards",
    "postings": "postings",
    "files": "posting_files",
    "records": "job_records",
    "stored_jobs": "stored_jobs",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions in `jobmart.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_public = getattr(
                member, "__module__", None
            ) == module_info.name and not name.startswith("_")
            if is_public and _get_parameter_names(member) == ["spark", "data_dir"]:
                queries_by_name[name] = member
    return queries_by_name


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_job_options(
    job_parser: argparse.ArgumentParser, parameters: list[str]
) -> None:
    if "files" in parameters:
        job_parser.add_argument(
            "--csv", help="postings CSV files, or the output of collect, to read"
        )
    if "stored_jobs" in parameters:
        job_parser.add_argument(
            "--stored-csv", help="store CSV files, or the output of a crawl"
        )
    if "byte_order_mark" in parameters:
        job_parser.add_argument(
            "--byte-order-mark", action="store_true", help="for opening in Excel"
        )
    if "run_date" in parameters:
        today = datetime.now(UTC).date()
        job_parser.add_argument("--run-date", type=date.fromisoformat, default=today)
    if "run_ids" in parameters:
        job_parser.add_argument(
            "--run-ids", type=int, nargs="+", help="runs to take; else all"
        )
        job_parser.add_argument(
            "--first-page", type=int, help="leave out each run's earlier pages"
        )
        job_parser.add_argument(
            "--last-page", type=int, help="leave out each run's later pages"
        )
    if "start_idx" in parameters:
        job_parser.add_argument(
            "--start-idx", type=int, default=0, help="first record of each file"
        )
        job_parser.add_argument("--end-idx", type=int, help="first record to leave out")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "--data", default=".", help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
        _add_job_options(job_parser, _get_parameter_names(job))
        if name in STREAM_JOBS:
            job_parser.add_argument(
                "--every", help='keep running, e.g. "5 minutes"; else catch up'
            )
            job_parser.add_argument("--files-per-batch", type=int)

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Show or write the result of a ready-made query."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--data", default=".", help="folder of the input tables")
    query_parser.add_argument(
        "--output", help="new folder for the whole result; else show its first rows"
    )
    query_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    return parser


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: str
) -> object:
    table = _INPUT_TABLES[parameter]
    if table == "posting_files" and options.csv:
        if collect.is_collect_output(spark, options.csv):
            return collect.read_collected(spark, options.csv)
        return read_posting_files(spark, options.csv)
    if table == "stored_jobs":
        if options.stored_csv:
            return read_store_files(
                spark, options.stored_csv, f"{options.output}/store_problems"
            )
        return read_optional_table(spark, options.data, table)
    if options.command in STREAM_JOBS:
        return stream_table(spark, options.data, table, options.files_per_batch)
    reader = read_for_parsing if table == "posting_files" else read_table
    return reader(spark, options.data, table)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = (BATCH_JOBS | STREAM_JOBS)[options.command]
    parameters = _get_parameter_names(job)
    inputs = {
        name: _resolve_argument(spark, options, name)
        for name in parameters
        if name in _INPUT_TABLES
    }
    job_options = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    result = job(**inputs, **job_options)
    if options.command in STREAM_JOBS:
        result.start(options.every).awaitTermination()
        result = result.read()
    print(f"{options.command}: {result.count()} rows, written under {options.output}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Spark configuration comes from spark-submit or spark-defaults.conf."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28} {_get_docstring_summary(query)}")
    elif options.command == "query":
        result = discover_queries()[options.name](build_session(), options.data)
        if options.output:
            write_files(result, options.output, options.format)
        else:
            result.show(truncate=40)
    else:
        _run_job(build_session(), options)
