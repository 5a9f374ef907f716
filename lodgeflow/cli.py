"""Split, load, merge and analyse rental-listing documents on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lodgeflow import schema
from lodgeflow.catalog import all_queries
from lodgeflow.errors import LodgeflowError
from lodgeflow.plans import chain, discovery, loading, reports, splitting, views
from lodgeflow.session import get_session
from lodgeflow.sources import deliveries
from lodgeflow.sources.bucketed import BucketedTables, store_bucketed
from lodgeflow.sources.collection import require_documents
from lodgeflow.sources.connector import Endpoint
from lodgeflow.sources.csv_files import named_csv_records
from lodgeflow.sources.outputs import VersionedOutput, Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming.documents import DocumentSplitter
from lodgeflow.streaming.reviews import DailyReviews, GuestTrips
from lodgeflow.streaming.running import read_parquet_stream
from lodgeflow.streaming.scrapes import AvailabilityReport, LatestFacts, PriceAlerts

log = logging.getLogger("lodgeflow")

# Job name -> (job class, input schema, whether it needs the stored dimensions).
STREAMING_JOBS = {
    "split-documents": (DocumentSplitter, schema.DOCUMENT_LINES_SCHEMA, False),
    "latest-facts": (LatestFacts, schema.SCRAPES_SCHEMA, False),
    "availability": (AvailabilityReport, schema.SCRAPES_SCHEMA, True),
    "price-alerts": (PriceAlerts, schema.SCRAPES_SCHEMA, False),
    "daily-reviews": (DailyReviews, schema.REVIEWS_SCHEMA, True),
    "guest-trips": (GuestTrips, schema.REVIEWS_SCHEMA, False),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a job rejects its input or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except LodgeflowError as error:
        log.error("%s", error)
        return 1
    return 0


def _list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = all_queries().get(args.name)
    if query is None:
        raise LodgeflowError(f"there is no query {args.name}; 'list' shows them all")
    if "target" in inspect.signature(query).parameters:
        _show(query(get_session(), args.data, target=args.target), args)
    else:
        _write_or_show(query(get_session(), args.data), args)


def _run_sql(args: argparse.Namespace) -> None:
    """Run SQL over listing_elemental, listing_dimensions, listing_facts and listings."""
    tables = _get_tables(args)
    if args.infer:
        views.register_views(tables)
        _write_or_show(discovery.document_sql(tables.lines, args.text), args)
    else:
        _write_or_show(views.run_sql(tables, args.text), args)


def _bucket_tables(args: argparse.Namespace) -> None:
    """Copy the three datasets into catalog tables that join without a shuffle."""
    store_bucketed(Tables(get_session(), args.data), args.database, args.buckets)


def _split_documents(args: argparse.Namespace) -> None:
    """Split source documents into CSV records, dimension documents and fact documents."""
    output = splitting.split_and_write(
        _read_document_lines(get_session(), args), args.target, args.unique_keys
    )
    _show(output.counts(), args)


def _load_dimensions(args: argparse.Namespace) -> None:
    """Replace a collection with exported dimension documents, recount it and show one."""
    spark = get_session()
    files_df = _read_exports(spark, args, "dimensions")
    collection = _resolve_collection(spark, args.target)
    counts_df = loading.load_dimensions(
        files_df, collection, Table(spark, args.quarantine)
    )
    _show(counts_df, args)
    if not counts_df.first().docs_written:
        raise LodgeflowError(
            f"no document could be loaded; the reasons are in {args.quarantine}"
        )
    _show(loading.inspect_collection(loading.read_dimensions(spark, collection)), args)


def _load_facts(args: argparse.Namespace) -> None:
    """Append the exported fact files that are not loaded yet."""
    spark = get_session()
    loader = loading.FactLoad(Table(spark, args.target))
    files_df = _read_exports(spark, args, "facts")
    if "path" in files_df.columns:
        files_df = deliveries.assign_stable_file_ids(files_df)
    loader.run(files_df, args.chunks)
    _show(loader.ledger().groupBy("status").count(), args)


def _load_folder(args: argparse.Namespace) -> None:
    """Replace typed tables with a folder's CSV and fact files, and count what was rejected."""
    target = Table(get_session(), args.target)
    loading.load_folder(target.spark, args.source, target)
    _show(target.read_beside("quarantine").groupBy("reason").count(), args)


def _show_reports(args: argparse.Namespace) -> None:
    """Show the standing reports, all six or those given by number."""
    spark = get_session()
    if args.collection and not args.split:
        raise LodgeflowError("--collection goes with --split")
    if args.data:
        datasets = _get_tables(args).datasets()
    elif args.split:
        collection = (
            _resolve_collection(spark, args.collection) if args.collection else None
        )
        datasets = chain.read_report_datasets(
            splitting.SplitOutput(spark, args.split), collection
        )
    else:
        files_df = deliveries.read_export_files(
            spark, dict(zip(schema.DATASET_SCHEMAS, args.files))
        )
        csv_df = named_csv_records(
            files_df.filter("dataset = 'elemental'"), schema.ELEMENTAL_SCHEMA
        )
        collection = Table(spark, new_scratch_path(spark, "dimensions"))
        datasets = loading.load_hybrid(files_df, collection, csv_df)
    require_documents(datasets["dimensions"], "dimension")
    report_dfs = reports.build_reports(datasets, args.numbers or list(reports.REPORTS))
    for report_no, report_df in report_dfs.items():
        print(reports.REPORTS[report_no].build.__doc__.splitlines()[0])
        _show(report_df.orderBy("row_no"), args)


def _run_pipeline(args: argparse.Namespace) -> None:
    """Run the whole chain: split, load the dimensions, and answer the six reports."""
    reports_df = chain.documents_to_reports(
        _read_document_lines(get_session(), args), args.target
    )
    _show(reports_df.orderBy("report_no", "row_no"), args)


def _sync_dimensions(args: argparse.Namespace) -> None:
    """Replace one database's dimension collection from another database's listings."""
    settings = json.loads(Path(args.settings).read_text("utf-8"))
    source = Endpoint(**settings["source"])
    target = Endpoint(**settings["target"])
    _show(
        loading.sync_dimensions(
            get_session(), source, target, settings.get("order", ())
        ),
        args,
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    spark = get_session()
    job_class, input_schema, needs_listings = STREAMING_JOBS[args.job]
    if needs_listings and not args.data:
        raise LodgeflowError(f"{args.job} needs --data for the listings' markets")
    listings = [Tables(spark, args.data).flat("dimensions")] if needs_listings else []
    job = job_class(spark, args.target, *listings)
    stream_df = read_parquet_stream(spark, args.source, input_schema, args.max_bytes)
    job.start(stream_df, args.every).awaitTermination()
    _show(job.result(), args)


def _list_outputs(args: argparse.Namespace) -> None:
    """List the live folders of a target, and the superseded ones that may be removed."""
    output = VersionedOutput(get_session(), args.target)
    for state, folders in (
        ("live", output.commits()),
        ("superseded", output.superseded()),
    ):
        for folder in folders:
            print(f"{state}\t{folder}")


def _get_tables(args: argparse.Namespace) -> Tables:
    tables = Tables(get_session(), args.data)
    return BucketedTables(tables, args.database) if args.database else tables


def _read_document_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source.startswith("@"):
        return _resolve_collection(spark, args.source).lines(spark, args.order)
    if args.format == "table":
        return spark.read.schema(schema.DOCUMENT_LINES_SCHEMA).parquet(args.source)
    return deliveries.read_document_lines(spark, args.source)


def _read_exports(
    spark: SparkSession, args: argparse.Namespace, dataset: str
) -> DataFrame:
    if args.format == "table" and not VersionedOutput(spark, args.source).version():
        return spark.read.schema(schema.EXPORT_FILES_SCHEMA).parquet(args.source)
    return deliveries.read_delivered_documents(spark, args.source, dataset)


def _resolve_collection(spark: SparkSession, location: str) -> loading.Collection:
    """Resolve a table directory, or an ``@``-prefixed JSON file of connector format and options."""
    if location.startswith("@"):
        return Endpoint(**json.loads(Path(location[1:]).read_text("utf-8")))
    return Table(spark, location)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.target:
        Table(df.sparkSession, args.target).replace(df)
    else:
        _show(df, args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, source_help: str = "", format_help: str = ""
    ):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        if source_help:
            sub.add_argument("--source", required=True, help=source_help)
            sub.add_argument(
                "--target", required=True, help="the folder that receives the output"
            )
        if format_help:
            sub.add_argument(
                "--format",
                choices=["table", "files"],
                default="table",
                help=format_help,
            )
        return sub

    data_help = "the folder of input tables"
    database_help = (
        "read the three datasets from their bucketed copies in this database"
    )
    add_command("list", _list_queries)

    sub = add_command("query", _run_query)
    sub.add_argument("name")
    sub.add_argument("--data", required=True, help=data_help)
    sub.add_argument(
        "--target", help="keep what the job writes here, or else store its result"
    )

    sub = add_command("sql", _run_sql)
    sub.add_argument("text")
    sub.add_argument("--data", required=True, help=data_help)
    sub.add_argument("--database", help=database_help)
    sub.add_argument("--target", help="store the result here instead of printing it")
    sub.add_argument(
        "--infer",
        action="store_true",
        help="add listing_documents: the source documents with all fields, undeclared ones too",
    )

    sub = add_command("bucket", _bucket_tables)
    sub.add_argument("--data", required=True, help=data_help)
    sub.add_argument("--database", required=True)
    sub.add_argument("--buckets", required=True, type=int)

    lines_help = (
        "a Parquet table of doc_no and doc, or @CONNECTOR.json",
        "'files' reads JSON Lines",
    )
    exports_help = (
        "the target of a split, or a Parquet table of exported files",
        "'files' reads JSON arrays, or JSON Lines if the names end in .jsonl, .ndjson or .txt",
    )
    order_kwargs = {
        "nargs": "+",
        "default": (),
        "help": "the connector's columns that say which is first",
    }
    add_command("run", _run_pipeline, *lines_help).add_argument(
        "--order", **order_kwargs
    )
    sub = add_command("split", _split_documents, *lines_help)
    sub.add_argument("--order", **order_kwargs)
    sub.add_argument(
        "--unique-keys",
        action="store_true",
        help="quarantine all but the first line of each key",
    )
    add_command("load-dimensions", _load_dimensions, *exports_help).add_argument(
        "--quarantine", required=True, help="the folder that lists what is rejected"
    )
    add_command("load-facts", _load_facts, *exports_help).add_argument(
        "--chunks",
        type=int,
        default=loading.CHUNKS,
        help="in how many commits to load them",
    )
    add_command(
        "load-folder", _load_folder, "a folder of CSV files and JSON arrays of facts"
    )
    add_command("outputs", _list_outputs).add_argument("target")

    sub = add_command("reports", _show_reports)
    sub.add_argument("numbers", type=int, nargs="*")
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=data_help)
    source_group.add_argument(
        "--files", nargs=3, metavar=("CSV", "DIMENSIONS_JSON", "FACTS_JSON")
    )
    source_group.add_argument("--split", help="the target of a split")
    sub.add_argument(
        "--collection", help="the loaded dimensions: a folder, or @CONNECTOR.json"
    )
    sub.add_argument("--database", help=database_help)

    add_command("sync", _sync_dimensions).add_argument(
        "settings",
        help="a JSON file with the format and options of 'source' and 'target'",
    )

    sub = add_command("stream", _stream, "the folder to watch")
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument("--data", help=data_help)
    sub.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    sub.add_argument(
        "--max-bytes", type=int, help="the most input to take in one batch"
    )
    return parser
