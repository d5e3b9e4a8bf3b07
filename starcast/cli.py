"""CLI: `python -m starcast JOB ARGUMENTS`. Arguments are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType
from typing import get_args, get_origin

from starcast.plans import (
    datasets,
    discovery,
    embedding,
    evaluation,
    experiments,
    features,
    ingestion,
    monitoring,
    scoring,
    tags,
    training,
    updates,
)
from starcast.runtime import start_session
from starcast.streaming import features as live_features
from starcast.streaming import monitoring as live_monitoring
from starcast.streaming import scoring as live_scoring
from starcast.streaming.runner import Stream

JOB_MODULES = (
    features,
    ingestion,
    updates,
    tags,
    embedding,
    datasets,
    training,
    scoring,
    evaluation,
    experiments,
    discovery,
    monitoring,
    live_features,
    live_scoring,
    live_monitoring,
)


def jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameter is `spark`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    """Add a positional argument, an option, or one option per field of a settings dataclass."""
    arg_type = next(iter(get_args(annotation)), annotation)
    option = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=arg_type)
    elif is_dataclass(default):
        for field in fields(default):
            value = getattr(default, field.name)
            _add_parameter(parser, f"{name}.{field.name}", field.type, value)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            option,
            # Output written to a temporary directory would be lost when the command exits.
            required=name == "output_dir",
            type=arg_type,
            nargs="+" if get_origin(annotation) in (Sequence, tuple) else None,
            default=default,
            metavar=arg_type.__name__.upper(),
            help=None if default is None else "default: %(default)s",
        )


def _parse_parameter_value(parameter: inspect.Parameter, args: dict):
    if not is_dataclass(parameter.default):
        return args[parameter.name]
    return parameter.annotation(
        **{
            f.name: f.type(args[f"{parameter.name}.{f.name}"])
            for f in fields(parameter.default)
        }
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starcast", description="Run a starcast job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_parameter(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def parse(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> tuple[Callable, dict, str | None]:
    """Parse the command line into a job, its keyword arguments and an optional result path."""
    args = vars(build_parser(modules).parse_args(argv))
    kwargs = {
        p.name: _parse_parameter_value(p, args)
        for p in _get_job_parameters(args["job"])
    }
    return args["job"], kwargs, args["result"]


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    job, kwargs, result_path = parse(argv, modules)
    result = job(start_session(f"starcast {job.__name__}"), **kwargs)
    if isinstance(result, Stream):
        result = result.wait()
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
