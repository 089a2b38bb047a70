"""Run the jobs and queries of the earthquake risk library."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tremorgrid.plans.catalog.history import run_catalog_as_known
from tremorgrid.plans.exploration.report import run_exploration
from tremorgrid.plans.exposure.insurance import run_insurance_gap
from tremorgrid.plans.exposure.scores import run_exposure_score
from tremorgrid.plans.hazard.publishing import run_seismic_score
from tremorgrid.plans.ingest.area_records import run_area_load
from tremorgrid.plans.ingest.build import run_catalog_build
from tremorgrid.plans.ingest.dumps import run_dump_load
from tremorgrid.plans.ingest.layers import run_layer_load
from tremorgrid.registry import discover_queries
from tremorgrid.reporting import log
from tremorgrid.session import build_session
from tremorgrid.sources.sinks import write_table


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = 20,
) -> None:
    """Run a query and show its first rows. If ``output_dir`` is set, write its tables and ``result`` there."""
    query = discover_queries()[name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, data_dir, output_dir) if writes_tables else query(spark, data_dir)
    )
    if output_dir:
        result_df = write_table(result_df, f"{output_dir}/result")
    result_df.show(rows, truncate=60)


COMMANDS = {
    "build-catalog": run_catalog_build,
    "load-areas": run_area_load,
    "load-dump": run_dump_load,
    "load-layer": run_layer_load,
    "score-hazard": run_seismic_score,
    "explore": run_exploration,
    "score-exposure": run_exposure_score,
    "score-insurance": run_insurance_gap,
    "catalog-as-known": run_catalog_as_known,
    "query": run_query,
}
_VALUE_PARSERS = {date: date.fromisoformat, float: float, int: int}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    COMMANDS[command](build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand from each job's signature. Required parameters are positional; the rest become flags."""
    parser = argparse.ArgumentParser(prog="tremorgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    name,
                    metavar=name,
                    choices=discover_queries() if name == "name" else None,
                )
            else:
                parse = _VALUE_PARSERS.get(type(parameter.default), str)
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=parse,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]
