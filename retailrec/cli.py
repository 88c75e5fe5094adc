"""Command-line interface: run the full job, one stage or a query, or look up recommendations."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from retailrec.errors import DataError, RunError
from retailrec.plans.publishing import get_customer_documents
from retailrec.plans.run import STAGE_NAMES, RecommendationRun
from retailrec.queries import (
    distributions,
    evaluation,
    features,
    preparation,
    quality,
    recommendations,
    sales,
    serving,
    streams,
)
from retailrec.session import build_session
from retailrec.settings import TABLE_FORMATS, Settings
from retailrec.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUERY_MODULES = (
    preparation,
    quality,
    distributions,
    sales,
    features,
    recommendations,
    serving,
    evaluation,
    streams,
)
MAX_DISPLAY_ROWS = 20


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retailrec").setLevel(logging.INFO)
    try:
        options.action(build_session(master=options.master), options)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    run = RecommendationRun(
        spark, options.input, options.output, settings, options.run_id
    )
    if options.stage:
        run.run_stage(options.stage)
    else:
        run.complete().show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = available_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.reuse and "reuse" not in query_params:
        raise RunError(f"Query {options.name} has no stored tables to reuse")
    optional_kwargs = {"output_dir": options.output, "reuse": options.reuse}
    kwargs = {
        name: value for name, value in optional_kwargs.items() if name in query_params
    }
    result = query(spark, options.input, **kwargs)
    if options.output:
        warehouse = Warehouse(spark, f"{options.output}/results", options.format)
        result = warehouse.store(options.name, result)
    result.show(MAX_DISPLAY_ROWS)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.run_dir, options.table_format)
    documents = dict(get_customer_documents(warehouse, options.customers).collect())
    for customer_id in options.customers:
        if customer_id in documents:
            print(documents[customer_id])
        else:
            log.warning("No recommendations for customer %s", customer_id)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailrec", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    cluster = argparse.ArgumentParser(add_help=False)
    cluster.add_argument("--master", help="Spark master, unless spark-submit gives one")
    common = argparse.ArgumentParser(add_help=False, parents=[cluster])
    common.add_argument("--input", required=True, help="folder of the input tables")

    run = commands.add_parser(
        "run", parents=[common], help="run the recommendation job"
    )
    run.add_argument(
        "--output", required=True, help="folder under which each run gets its own"
    )
    run.add_argument(
        "--run-id", help="name of the run; that of a stopped run resumes it"
    )
    run.add_argument("--stage", choices=STAGE_NAMES, help="run only this stage")
    for field in fields(Settings):
        flag = "--" + field.name.replace("_", "-")
        arg_type = type(field.default)
        run.add_argument(
            flag, type=arg_type, default=field.default, help="default: %(default)s"
        )
    run.set_defaults(action=_run)

    query = commands.add_parser("query", parents=[common], help="run one query")
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="folder for the result and any tables the query writes"
    )
    query.add_argument(
        "--format", choices=TABLE_FORMATS, default="parquet", help="of the result"
    )
    query.add_argument(
        "--reuse", action="store_true", help="start from the tables in --output"
    )
    query.set_defaults(action=_query)

    lookup = commands.add_parser(
        "lookup", parents=[cluster], help="print customers' lists as JSON"
    )
    lookup.add_argument("customers", nargs="+", metavar="CUSTOMER_ID")
    lookup.add_argument("--run-dir", required=True, help="folder of a finished run")
    lookup.add_argument("--table-format", choices=TABLE_FORMATS, default="parquet")
    lookup.set_defaults(action=_lookup)
    return parser
