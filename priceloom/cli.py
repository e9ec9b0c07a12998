"""Run catalogue jobs and query the clean table."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from priceloom.errors import NoGamesError, PriceloomError
from priceloom.plans.catalogue.storage import (
    CLEAN_TABLE,
    build_clean_table,
    load_clean_table,
    store_games,
)
from priceloom.plans.changes import reloads
from priceloom.plans.changes.listings import ListingCatalogue
from priceloom.plans.dashboard.requests import ROUTES
from priceloom.plans.deliveries.ingestion import (
    FILE_REPORT,
    ReadOptions,
    ingest,
    open_delivery,
)
from priceloom.plans.marts.builders import (
    ALL_MARTS,
    BUILDERS,
    MartSettings,
    build_marts,
    describe,
)
from priceloom.plans.marts.refresh import Refresh
from priceloom.registry import get_all_queries
from priceloom.schema import (
    CATALOGUE_COLUMNS,
    CLEAN_COLUMNS,
    HEADER_ALIASES,
    UPDATES_SCHEMA,
)
from priceloom.session import build_session
from priceloom.sources.csv_tables import publish_csv
from priceloom.sources.tables import read_for_parsing, read_table, overwrite_table
from priceloom.sources.workspace import scratch_space
from priceloom.streaming.catalogue import ExportIngestion, PricingMart
from priceloom.streaming.listings import CleanUpdates, GenreFreeShare, LatestListings
from priceloom.streaming.prices import DailyPriceStats, PriceDropAlerts

STREAMS = {
    "ingest-exports": ExportIngestion,
    "pricing-mart": PricingMart,
    "clean-updates": CleanUpdates,
    "latest-listings": LatestListings,
    "daily-price-stats": DailyPriceStats,
    "price-drop-alerts": PriceDropAlerts,
    "genre-free-share": GenreFreeShare,
}

REQUEST_PARAMETERS = {
    "max_price": float,
    "name_contains": str,
    "limit": int,
    "top_n": int,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("priceloom").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_space(spark):
            args.run(spark, args)
    except PriceloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_clean(spark: SparkSession, args: Namespace) -> None:
    """Build the clean table from a raw Parquet export."""
    options = args.csv, args.by_app_id, args.free_form_dates
    _print_row_count(build_clean_table(spark, args.export, args.table, *options))


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a CSV file, CSV directory or Parquet table of file contents into a clean table."""
    _print_row_count(
        store_games(_ingest_games(spark, args), f"{args.output_dir}/{CLEAN_TABLE}")
    )


def _run_marts(spark: SparkSession, args: Namespace) -> None:
    """Publish marts from the stored clean table."""
    marts = BUILDERS.get(args.builder, ALL_MARTS)
    _print_rows(
        describe(
            build_marts(
                spark, args.table, args.marts_dir, marts, _build_mart_settings(args)
            )
        )
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the clean table and all marts from delivered CSV files."""
    refresh = Refresh(
        spark, args.output_dir, args.refresh_id, _build_mart_settings(args)
    )
    _print_rows(refresh.run(lambda: _ingest_games(spark, args)))


def _run_request(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard request against the clean table and print the result as JSON."""
    parameters = {
        name: value for name, value in vars(args).items() if name in REQUEST_PARAMETERS
    }
    _print_rows(ROUTES[args.route](load_clean_table(spark, args.table), **parameters))


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Append games with new names from an export to a clean table, creating it if needed."""
    games_df = reloads.read_numbered_export(spark, args.export, args.export_no)
    _print_row_count(reloads.insert_new_games(games_df, args.table))


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill partitions of a clean table partitioned by release year."""
    games_df = reloads.read_validated_export(spark, args.export)
    if args.all_years:
        _print_row_count(reloads.store_by_year(games_df, args.table))
    else:
        _print_row_count(reloads.reload_years(games_df, args.table, args.years))


def _run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a numbered batch of listing updates into the catalogue by listing id."""
    catalogue = ListingCatalogue(spark, args.table)
    if args.listings:
        catalogue.load(_read_listings(spark, args.listings))
    updates_df = read_for_parsing(spark, args.updates, UPDATES_SCHEMA)
    catalogue.merge(args.batch_no, updates_df)
    _print_row_count(catalogue.read())


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    extra_args = [_read_listings(spark, args.listings)] if "listings" in args else []
    job = STREAMS[args.job](spark, args.output_dir, *extra_args)
    job.start(args.source_dir, args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query on a data directory and show or write the result."""
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    if args.parquet:
        overwrite_table(result_df, args.parquet)
    elif args.csv:
        publish_csv(result_df, args.csv)
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="priceloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for path in path_args:
            subparser.add_argument(path)
        return subparser

    clean_parser = _add_date_options(
        add_command("clean", _run_clean, "export", "table")
    )
    clean_parser.add_argument(
        "--csv", metavar="PATH", help="also hand the table over as CSV"
    )
    clean_parser.add_argument(
        "--by-app-id", action="store_true", help="keep one row per listing id"
    )

    _add_read_options(add_command("ingest", _run_ingest, "source", "output_dir"))

    marts_parser = _add_mart_options(
        add_command("marts", _run_marts, "table", "marts_dir")
    )
    marts_parser.add_argument(
        "--builder", choices=BUILDERS, help="publish only this family of marts"
    )

    refresh_parser = _add_mart_options(
        _add_read_options(add_command("refresh", _run_refresh, "source", "output_dir"))
    )
    refresh_parser.add_argument(
        "--refresh-id", help="give the same id again to resume a stopped refresh"
    )

    _add_routes(add_command("ask", _run_request, "table"))

    append_parser = add_command("append", _run_append, "export", "table")
    append_parser.add_argument(
        "--export-no", type=int, required=True, help="1 for the first, and so on"
    )

    years_group = add_command(
        "backfill", _run_backfill, "export", "table"
    ).add_mutually_exclusive_group(required=True)
    years_group.add_argument("--years", type=int, nargs="+")
    years_group.add_argument(
        "--all-years", action="store_true", help="create or replace the table"
    )

    upsert_parser = add_command("upsert", _run_upsert, "updates", "table")
    upsert_parser.add_argument(
        "--batch-no", type=int, required=True, help="1 for the first, and so on"
    )
    upsert_parser.add_argument(
        "--listings", metavar="PATH", help="a clean table by id to start from"
    )

    _add_streams(add_command("stream", _run_stream))

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument("--parquet", metavar="PATH")
    output_group.add_argument("--csv", metavar="PATH")

    subparsers.add_parser("list", help="List the queries.")
    return parser


def _add_routes(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="route", required=True)
    for name, handler in ROUTES.items():
        route_parser = subparsers.add_parser(name, help=_get_doc_summary(handler))
        for param_name, param_type in REQUEST_PARAMETERS.items():
            if param_name in inspect.signature(handler).parameters:
                route_parser.add_argument(
                    f"--{param_name.replace('_', '-')}", type=param_type
                )


def _add_streams(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job_class in STREAMS.items():
        job_parser = subparsers.add_parser(name, help=_get_doc_summary(job_class))
        job_parser.add_argument("source_dir")
        job_parser.add_argument("output_dir")
        job_parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
        if job_class is PriceDropAlerts:
            job_parser.add_argument(
                "--listings", required=True, help="a clean table by listing id"
            )


def _add_read_options(parser: ArgumentParser) -> ArgumentParser:
    def parse_alias(text: str) -> tuple[str, str]:
        header, _, column = text.rpartition("=")
        if not header or column not in CATALOGUE_COLUMNS:
            raise ArgumentTypeError(
                f"give HEADER= and one of {', '.join(CATALOGUE_COLUMNS)}"
            )
        return header, column

    parser.add_argument(
        "--alias",
        type=parse_alias,
        action="append",
        default=[],
        metavar="HEADER=COLUMN",
        help="accept a further header, such as Publishers=Publisher",
    )
    parser.add_argument(
        "--realign", action="store_true", help="restore all shifted columns"
    )
    parser.add_argument(
        "--typed-in", metavar="PATH", help="a raw export that follows the files"
    )
    return _add_date_options(parser)


def _add_date_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--free-form-dates", action="store_true", help="read dates in any spelling"
    )
    return parser


def _ingest_games(spark: SparkSession, args: Namespace) -> DataFrame:
    read_options = ReadOptions(
        {**HEADER_ALIASES, **dict(args.alias)}, args.realign, args.free_form_dates
    )
    manual_entries_df = (
        read_table(spark, args.typed_in, ["row_id"]) if args.typed_in else None
    )
    games_df = ingest(
        open_delivery(spark, args.source),
        args.output_dir,
        read_options,
        manual_entries_df,
    )
    report_path = f"{args.output_dir}/{FILE_REPORT}"
    if read_table(spark, report_path).filter("NOT rejected").isEmpty():
        raise NoGamesError(
            f"Every delivered file is empty or was rejected; see {report_path}"
        )
    return games_df


def _add_mart_options(parser: ArgumentParser) -> ArgumentParser:
    defaults = MartSettings()
    parser.add_argument(
        "--include-free", action="store_true", help="in the pricing marts"
    )
    parser.add_argument(
        "--min-total-reviews", type=int, default=defaults.min_total_reviews
    )
    parser.add_argument(
        "--min-games-per-genre", type=int, default=defaults.min_games_per_genre
    )
    return parser


def _build_mart_settings(args: Namespace) -> MartSettings:
    return MartSettings(
        not args.include_free, args.min_total_reviews, args.min_games_per_genre
    )


def _read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, required=["app_id", *CLEAN_COLUMNS])


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _print_rows(df: DataFrame) -> None:
    """Collect and print rows as JSON. Only for small results: reports or row-limited responses."""
    print(json.dumps([row.asDict() for row in df.collect()], ensure_ascii=False))


def _print_row_count(df: DataFrame) -> None:
    print(json.dumps({"rows": df.count()}))
