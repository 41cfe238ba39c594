"""Command-line interface: ``python -m foliomill JOB --input-dir FOLDER [options]``.

Each public function in the job modules becomes a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from foliomill.plans import (
    advice,
    book,
    learning,
    loading,
    maintenance,
    market,
    portfolios,
    publishing,
    steps,
)
from foliomill.session import build_session
from foliomill.sources.tables import Outputs
from foliomill.streaming import quotes, requests
from foliomill.streaming.runner import Refresh

_BATCH_MODULES = (
    loading,
    advice,
    portfolios,
    publishing,
    maintenance,
    market,
    book,
    learning,
)
_MODULES = (*_BATCH_MODULES, quotes, requests, steps)
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all runnable jobs, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job. Its result goes to ``--output-dir``; without one, the first rows are printed."""
    options = vars(_build_parser(modules).parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job_name = options.pop("job")
    output_dir = options.pop("output_dir")
    job = discover_jobs(modules)[job_name]
    parameters = inspect.signature(job).parameters
    if "refresh" in parameters:
        options["refresh"] = Refresh(
            **{field: options.pop(field) for field in vars(Refresh())}
        )
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    spark = build_session()
    result_df = job(spark, **options)
    if output_dir is None:
        result_df.show(truncate=40)
    elif "output_dir" not in parameters:
        Outputs(spark, output_dir).publish(job_name, result_df)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("foliomill", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output-dir", help="folder to publish the results in")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is Refresh:
                for field in inspect.signature(Refresh).parameters.values():
                    _add_option(subparser, field)
            elif parameter.name not in ("spark", "input_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=_PARSERS[option_type],
            default=parameter.default,
            help="default: %(default)s",
        )
