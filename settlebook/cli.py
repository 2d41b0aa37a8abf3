"""CLI entry point: `python -m settlebook JOB --tables FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from settlebook.config import Settings
from settlebook.jobs import all_jobs
from settlebook.plans.payment_files import run_payments_report
from settlebook.session import build_session
from settlebook.sources.sinks import write_table
from settlebook.sources.tables import COLUMN_MAPPING_PREFIX

_PATH_OPTIONS = {
    "data_dir": ("--tables", "folder of the input tables, or catalog:<database>"),
    "workbooks": ("--workbooks", "folder of payment workbooks"),
    "catalogs": ("--catalogs", "folder of catalog CSV files"),
}


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


_PARSERS = {date: date.fromisoformat, Decimal: amount}


def _add_option(parser, name: str, example: object) -> None:
    """Add an option with its type inferred from `example`. Omitted options are left unset."""
    if isinstance(example, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(example, dict):
        kwargs = {
            "nargs": "+",
            "metavar": "PLATFORM=KEY",
            "type": lambda text: text.split("=", 1),
        }
    else:
        is_tuple = isinstance(example, tuple)
        value_type = type(example[0] if is_tuple else example)
        kwargs = {
            "nargs": "+" if is_tuple else None,
            "type": _PARSERS.get(value_type, value_type),
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, exposing its parameters and settings as options."""
    parser = argparse.ArgumentParser(prog="settlebook", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {
        run_payments_report.__name__: run_payments_report,
        **all_jobs(),
    }.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        command.add_argument(
            "--output",
            required="output" in parameters
            and parameters["output"].default is not None,
            help="folder to write into; without it, the first rows are shown",
        )
        command.add_argument(
            "--stored-as",
            nargs="+",
            default=[],
            metavar="TABLE[.COLUMN]=NAME",
            type=lambda text: text.split("=", 1),
            help="your own names of input tables and columns",
        )
        for parameter in parameters.values():
            if parameter.name in _PATH_OPTIONS:
                flag, help_text = _PATH_OPTIONS[parameter.name]
                command.add_argument(
                    flag, dest=parameter.name, required=True, help=help_text
                )
            elif parameter.name == "settings":
                group = command.add_argument_group(
                    "settings", "The as-of date defaults to today."
                )
                for setting in fields(Settings):
                    _add_option(group, setting.name, getattr(Settings(), setting.name))
            elif parameter.name not in ("spark", "output"):
                _add_option(command, parameter.name, parameter.default)
    return parser


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict
) -> DataFrame:
    """Call `job` with the parsed `options` that match its signature."""
    parameters = inspect.signature(job).parameters
    kwargs = {name: options[name] for name in parameters if name in options}
    if "settings" in parameters:
        overrides = {
            f.name: options[f.name] for f in fields(Settings) if f.name in options
        }
        defaults = parameters["settings"].default or Settings()
        kwargs["settings"] = replace(defaults, **{"as_of": date.today(), **overrides})
    return job(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    try:
        conf = {
            COLUMN_MAPPING_PREFIX + logical: actual
            for logical, actual in options.stored_as
        }
        result = run_job(build_session(conf=conf), options.job, vars(options))
    except AnalysisException as error:
        parser.exit(1, f"{parser.prog}: {error.getMessage()}\n")
    except (ValueError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.output:
        write_table(result, f"{options.output}/results/{options.job.__name__}")
    else:
        result.show(truncate=40)
