"""Command-line interface. Each job is a subcommand, with its keyword-only parameters as options."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from roadpanel.jobs import all_jobs
from roadpanel.plans.csv_forecasts import forecast_from_csv
from roadpanel.plans.csv_import import observations_from_csv, rate_panel_from_csv
from roadpanel.runtime import session_builder
from roadpanel.streaming.runner import Pace

# Keyword arguments for ``add_argument``, keyed by job parameter type.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple: {"type": float, "nargs": 2, "metavar": ("LOW", "HIGH")},
    Pace: {"type": lambda interval: Pace(interval=interval), "metavar": "INTERVAL"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, source, output_path = (options.pop(name) for name in ("job", "source", "save"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadpanel").setLevel(logging.INFO)
    spark = session_builder(f"roadpanel {job.__name__}").getOrCreate()
    result_df = job(
        spark, dict(source) if isinstance(source, list) else source, **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "roadpanel", description="Run a road-safety job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(job: Callable[..., DataFrame], **source_kwargs) -> None:
        description = inspect.getdoc(job).replace("``", "'")
        command = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument("source", **source_kwargs)
        command.add_argument(
            "--save", metavar="PATH", help="write the result here, as Parquet"
        )
        for name, default in (job.__kwdefaults__ or {}).items():
            param_type = (
                get_args(job.__annotations__[name])[0]
                if default is None
                else type(default)
            )
            flag = f"--{name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[param_type]
            command.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )

    add_command(rate_panel_from_csv, metavar="NAME=PATH", nargs="+", type=_named_path)
    for job in (observations_from_csv, forecast_from_csv):
        add_command(job, metavar="PATH", help="a CSV file or a folder of them")
    for job in all_jobs().values():
        add_command(job, metavar="DATA_DIR", help="the folder of input tables")
    return parser


def _named_path(argument: str) -> tuple[str, str]:
    name, separator, path = argument.partition("=")
    if not (separator and name.isidentifier()):
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {argument!r}")
    return name, path
