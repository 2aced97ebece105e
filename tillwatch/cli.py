"""Command-line interface to run plans, bootstrap, query or compact the warehouse, and start streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.features import SERVING_PIN_YEAR
from tillwatch.plans import (
    customers,
    deployment,
    evaluation,
    experiments,
    features,
    history,
    ingest,
    logs,
    sampling,
    searches,
    streams,
    training,
    warehousing,
)
from tillwatch.session import build_session
from tillwatch.sources.message_log import MessageLog, open_log
from tillwatch.streaming.ledger import start_ledger
from tillwatch.streaming.rollups import WATERMARK_DELAY, start_rollups
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.streaming.scorer import start_scorer
from tillwatch.streaming.system import start_pipeline
from tillwatch.warehouse import CARDHOLDERS, Warehouse

_PLAN_MODULES = (
    customers,
    ingest,
    history,
    features,
    sampling,
    training,
    searches,
    experiments,
    evaluation,
    deployment,
    streams,
    logs,
    warehousing,
)
_LOG_LOCATION_HELP = "a folder, or kafka://<servers>/<topic>[?latest]"


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_plan_options(plan: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name)
        for option in _get_plan_options(args.plan)
    }
    _save_or_show(args.plan(spark, args.data_dir, **options), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the warehouse's tables and views."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    previous_database = spark.catalog.currentDatabase()
    # Without a metastore, the catalog lasts only as long as the application.
    if not spark.catalog.databaseExists(warehouse.database):
        warehouse.publish_tables()
        warehouse.publish_views()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        _save_or_show(spark.sql(args.statement), args)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load master data and state boundaries, map clients to states, and publish the tables and views."""
    Warehouse(spark, args.warehouse, args.name).bootstrap(
        args.source_dir, args.multiline
    ).show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the ledger and rollup tables. Stop their streaming jobs first."""
    print(
        "Compacted:", ", ".join(Warehouse(spark, args.warehouse).compact()) or "nothing"
    )


def _build_streaming_run(args: argparse.Namespace) -> Run:
    return Run(args.progress or f"{args.warehouse}/progress", args.interval)


def _open_message_log(args: argparse.Namespace, location: str) -> MessageLog:
    return open_log(location, args.max_messages_per_batch)


def _build_scoring_args(spark: SparkSession, args: argparse.Namespace) -> tuple:
    """Build the leading positional arguments shared by ``start_scorer`` and ``start_pipeline``."""
    return (
        spark,
        _open_message_log(args, args.raw),
        Warehouse(spark, args.warehouse),
        args.models,
        _open_message_log(args, args.scored),
    )


def _scorer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the raw log and publish the decisions."""
    wait_for(
        start_scorer(
            *_build_scoring_args(spark, args),
            args.warehouse,
            _build_streaming_run(args).stage("scorer"),
            args.pin_year,
        )
    )


def _ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the ledger from the scored log."""
    warehouse = Warehouse(spark, args.warehouse)
    run = _build_streaming_run(args).stage("ledger")
    wait_for(
        start_ledger(
            spark,
            _open_message_log(args, args.scored),
            warehouse,
            args.warehouse,
            run,
            args.inverted_validity,
        )
    )


def _rollups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the merchant rollups from the scored log."""
    scored_log = _open_message_log(args, args.scored)
    run = _build_streaming_run(args).stage("rollups")
    wait_for(
        start_rollups(
            spark,
            scored_log,
            args.warehouse,
            run,
            args.lateness,
            args.by_arrival,
            args.inverted_validity,
        )
    )


def _system(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the scorer, ledger and rollup jobs in one application."""
    options = args.pin_year, args.lateness, args.by_arrival
    wait_for(
        *start_pipeline(
            *_build_scoring_args(spark, args),
            args.warehouse,
            _build_streaming_run(args),
            *options,
        )
    )


def _add_plan_subcommands(
    parser: argparse.ArgumentParser, output_parser: argparse.ArgumentParser
) -> None:
    subparsers = parser.add_subparsers(title="plans", metavar="PLAN", required=True)
    for name, plan in discover_plans().items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[output_parser], help=summary, description=description
        )
        subparser.set_defaults(handler=_run_plan, plan=plan)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for option in _get_plan_options(plan):
            flag = f"--{option.name.replace('_', '-')}"
            arg_type = str if option.default is None else type(option.default)
            if option.default is option.empty:
                subparser.add_argument(flag, required=True)
            else:
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=option.default,
                    help="default: %(default)s",
                )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. Each plan's keyword arguments become CLI options."""
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    (
        output_parser,
        database_parser,
        streaming_parser,
        scoring_parser,
        consumer_parser,
        window_parser,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    database_parser.add_argument(
        "--name",
        help="the warehouse's database in the catalog; default: the name of its folder",
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="else print so many of its rows",
    )
    streaming_parser.add_argument(
        "--scored", required=True, help=f"the log of decisions: {_LOG_LOCATION_HELP}"
    )
    streaming_parser.add_argument(
        "--progress", help="where to resume from; default: <warehouse>/progress"
    )
    streaming_parser.add_argument(
        "--interval", help="keep running, with a batch every '10 seconds', say"
    )
    streaming_parser.add_argument(
        "--max-messages-per-batch",
        type=int,
        help="take a backlog in batches of this size",
    )
    scoring_parser.add_argument(
        "--raw", required=True, help=f"the log of payments: {_LOG_LOCATION_HELP}"
    )
    scoring_parser.add_argument(
        "--models",
        nargs="+",
        required=True,
        help="a folder with both models, or one for each tier",
    )
    scoring_parser.add_argument(
        "--pin-year",
        type=int,
        default=SERVING_PIN_YEAR,
        help="the year to count PIN ages from",
    )
    consumer_parser.add_argument(
        "--inverted-validity",
        action="store_true",
        help="is_valid marks rejected payments",
    )
    window_parser.add_argument(
        "--lateness",
        default=WATERMARK_DELAY,
        help="how long windows stay open; default: %(default)s",
    )
    window_parser.add_argument(
        "--by-arrival", action="store_true", help="window by processing time"
    )

    def add_command(
        name: str, handler: Callable, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("warehouse", help="the warehouse folder")
        return subparser

    _add_plan_subcommands(
        subparsers.add_parser("run", help="Run a job or report over a data folder."),
        output_parser,
    )
    bootstrap_parser = add_command("bootstrap", _bootstrap, database_parser)
    bootstrap_parser.add_argument(
        "source_dir",
        help="the folder with the three master CSV files and the GeoJSON file",
    )
    bootstrap_parser.add_argument(
        "--multiline",
        nargs="*",
        default=[CARDHOLDERS],
        help="tables with line breaks in values",
    )
    query_parser = add_command("query", _query, output_parser, database_parser)
    query_parser.add_argument(
        "statement", help="for example: SELECT * FROM view_rollup_1d"
    )
    add_command("compact", _compact)
    add_command("system", _system, streaming_parser, scoring_parser, window_parser)
    add_command("scorer", _scorer, streaming_parser, scoring_parser)
    add_command("ledger", _ledger, streaming_parser, consumer_parser)
    add_command("rollups", _rollups, streaming_parser, consumer_parser, window_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.handler(build_session(), args)
