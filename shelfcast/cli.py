"""Command-line interface for running the full pipeline from CSV files or any built-in job."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import (
    demand,
    features,
    forecasts,
    ingest,
    models,
    quality,
    streams,
    training,
    updates,
)
from shelfcast.plans.run import run_forecast
from shelfcast.session import build_session
from shelfcast.settings import DEFAULTS, FULL_BOOSTING, QUICK_BOOSTING, Boosting
from shelfcast.sources.inputs import CsvInputs
from shelfcast.sources.tables import Table

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        features,
        quality,
        demand,
        training,
        models,
        forecasts,
        updates,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
PRESETS = {"full": FULL_BOOSTING, "quick": QUICK_BOOSTING}
RAW_FILES = {
    "sales": "sales_wide",
    "prices": "weekly_prices",
    "calendar": "day_calendar",
    "template": "forecast_template",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    result = (
        _run_full_pipeline(spark, args)
        if args.command == "run"
        else _run_job(spark, args)
    )
    result.show(args.show)


def _run_full_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = {table: getattr(args, option) for option, table in RAW_FILES.items()}
    inputs = CsvInputs(
        spark, paths, args.multiline, "double" if args.fractional else "int"
    )
    settings = replace(DEFAULTS, **_parse_settings(args.set))
    return run_forecast(
        inputs, args.out, settings, _resolve_boosting(args, FULL_BOOSTING)
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job. If it does not write its own output, save the result to a table named after the job."""
    job = JOBS[args.command]
    job_params = inspect.signature(job).parameters
    options = _parse_settings(args.option) | {
        name: text for name, text in args.option if name in ("store", "stores")
    }
    if "stores" in options:
        options["stores"] = options["stores"].split(",")
    if "settings" in job_params:
        options["settings"] = replace(
            job_params["settings"].default, **_parse_settings(args.set)
        )
    if "boosting" in job_params:
        options["boosting"] = _resolve_boosting(args, job_params["boosting"].default)
    if "out_dir" in job_params:
        return job(spark, args.data, out_dir=args.out, **options)
    return (
        Table(spark, f"{args.out}/{args.command}")
        .write(job(spark, args.data, **options))
        .read()
    )


def _resolve_boosting(args: argparse.Namespace, default: Boosting) -> Boosting:
    return replace(PRESETS.get(args.preset, default), **_parse_settings(args.boost))


def _parse_settings(pairs: Sequence[tuple[str, str]]) -> dict:
    """Convert name-value pairs to a dict, parsing literals such as numbers and tuples and leaving the rest as strings."""

    def parse_value(text: str):
        try:
            return ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return text

    return {name: parse_value(text) for name, text in pairs}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out",
        required=True,
        help="the output folder; a restart reuses what is finished there",
    )
    common.add_argument(
        "--set", **key_value_kwargs, help="a field of Settings, such as last_day=1941"
    )
    common.add_argument(
        "--preset", choices=PRESETS, help="the boosting settings to start from"
    )
    common.add_argument(
        "--boost", **key_value_kwargs, help="a field of Boosting, such as rounds=200"
    )
    common.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    common.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Sales features and demand forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="Go from four CSV inputs to the forecast file."
    )
    for option in RAW_FILES:
        run_parser.add_argument(f"--{option}", required=True, metavar="PATH")
    run_parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    run_parser.add_argument(
        "--fractional",
        action="store_true",
        help="allow sales that are not whole numbers",
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--option",
            **key_value_kwargs,
            help="another argument of the job, such as store=TX_101",
        )
    return parser
