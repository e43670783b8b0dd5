"""Run any job from the command line. A job's keyword settings become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tillhouse.plans import (
    documents,
    governance,
    history,
    ingestion,
    inventory,
    quality,
    retail,
    retrieval,
    risk,
    serving,
    supply,
    telemetry,
)
from tillhouse.session import build_session
from tillhouse.sources.writers import write_table

JOB_MODULES = (
    inventory,
    retail,
    history,
    ingestion,
    risk,
    serving,
    supply,
    documents,
    retrieval,
    governance,
    quality,
    telemetry,
)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """The jobs by name: the public functions of the job modules from a session and a data folder to a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _add_option(parser: argparse.ArgumentParser, setting: inspect.Parameter) -> None:
    """Offer a setting of a plain type as an option. Models, rules and policies can only be passed from Python."""
    optional = isinstance(setting.annotation, UnionType)
    kind = get_args(setting.annotation)[0] if optional else setting.annotation
    flag = "--" + setting.name.replace("_", "-")
    described = {"default": setting.default, "help": "default: %(default)s"}

    def value(text: str) -> object:
        return None if optional and text == "none" else _OPTION_PARSERS[kind](text)

    if kind is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **described)
    elif kind in _OPTION_PARSERS:
        parser.add_argument(
            flag, type=value, metavar=kind.__name__.upper(), **described
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """A parser with one command per job."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="Run a data job on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        command = commands.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save-as",
            metavar="TARGET",
            help="write the result to this new path or table",
        )
        for setting in inspect.signature(job).parameters.values():
            if setting.kind is setting.KEYWORD_ONLY:
                _add_option(command, setting)
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and save its result or show the first rows."""
    settings = vars(build_parser(modules).parse_args(arguments))
    name = settings.pop("job")
    target = settings.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = find_jobs(modules)[name](build_session(name), **settings)
    if target:
        write_table(result, target, "error")
    else:
        result.show(truncate=40)
