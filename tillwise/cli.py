"""The command line: ``python -m tillwise JOB --source ... --destination ...``."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillwise.session import build_session

JOB_PACKAGES = (
    "plans",
    "models",
    "reports",
    "churn",
    "baskets",
    "forecasting",
    "incremental",
    "streaming",
)
LOCATION_PARAMETERS = ("source", "destination", "url")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take a Spark session and a location and return a DataFrame."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillwise.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                takes_location = list(signature.parameters)[:2] in (
                    ["spark", param] for param in LOCATION_PARAMETERS
                )
                if (
                    is_public
                    and takes_location
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _argparse_kwargs(kind: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(kind, types.UnionType):
        return _argparse_kwargs(typing.get_args(kind)[0])
    if typing.get_origin(kind) is tuple:
        return _argparse_kwargs(typing.get_args(kind)[0]) | {"nargs": "+"}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if kind is date else kind}


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.default is parameter.empty or parameter.name == "destination":
            parser.add_argument(
                flag, required=True, **_argparse_kwargs(parameter.annotation)
            )
        else:
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_kwargs(parameter.annotation),
            )


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        kind = parameter.annotation
        return (
            kind(**_build_arguments(kind, args))
            if dataclasses.is_dataclass(kind)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(target)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the returned rows to this new folder instead of showing some",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), **_build_arguments(args.job, args))
    except (ValueError, OSError) as error:
        raise SystemExit(f"tillwise: {error}") from None
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
