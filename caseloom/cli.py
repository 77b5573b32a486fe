"""Command-line interface: ``python -m caseloom JOB DATA_DIR [options]``.

Each entry point in a ``queries`` module is exposed as a job. Its keyword-only parameters of supported types
become command-line options.
"""

import argparse
import datetime as dt
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from caseloom import plans
from caseloom.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]
_PARSERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.time: dt.time.fromisoformat,
}


def discover_jobs(module: types.ModuleType) -> JobRegistry:
    """Find a module's public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for name, function in vars(module).items():
        if (
            inspect.isfunction(function)
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            signature = inspect.signature(function)
            required = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


def get_all_jobs() -> JobRegistry:
    """Return the jobs of all workflows, keyed by name."""
    packages = [
        package.name
        for package in pkgutil.iter_modules(plans.__path__, "caseloom.plans.")
        if package.ispkg
    ]
    modules = [
        import_module(f"{package}.queries")
        for package in [*packages, "caseloom.streaming"]
    ]
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def _get_argparse_options(annotation: object) -> dict | None:
    """Return the ``add_argument`` options for a type annotation, or None if the CLI does not support the type."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    return {"type": _PARSERS[annotation]} if annotation in _PARSERS else None


def _build_parser(available: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caseloom", description="Run one of the programme's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of source tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and (
                options := _get_argparse_options(parameter.annotation)
            ):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Parse the arguments and run the selected job. ``available`` defaults to the jobs of all workflows."""
    options = vars(_build_parser(available or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
