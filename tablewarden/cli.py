"""Command-line interface: ``python -m tablewarden <job> <source> [options]``.

A job's keyword arguments are exposed as CLI options. Pass ``--help`` after the job name to list them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame

from tablewarden import plans, streaming
from tablewarden.errors import ConstraintViolation, PermissionDenied, StoreError
from tablewarden.session import build_session
from tablewarden.streaming.runner import StreamOptions

_COMMAND_PACKAGES = (plans, streaming)
_ARG_CONVERTERS = {
    "float": float,
    "int": int,
    "Decimal": Decimal,
    "datetime": datetime.fromisoformat,
}


def jobs(
    packages: Sequence[ModuleType] = _COMMAND_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``packages`` whose first parameters are ``(spark, source)``, keyed by name."""
    jobs_by_name = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(inspect.signature(job).parameters)[
                    :2
                ] == ["spark", "source"]:
                    jobs_by_name[name] = job
    return jobs_by_name


def main(
    argv: Sequence[str] | None = None,
    packages: Sequence[ModuleType] = _COMMAND_PACKAGES,
) -> int:
    jobs_by_name = jobs(packages)
    args = vars(_build_parser(jobs_by_name).parse_args(argv))
    job = jobs_by_name[args.pop("job")]
    num_rows = args.pop("show")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    try:
        result = job(build_session(), **args)
    except (ConstraintViolation, PermissionDenied, StoreError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _build_parser(
    jobs_by_name: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewarden", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs_by_name.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("source", help="the store to read")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = {
        "dest": parameter.name,
        "default": argparse.SUPPRESS,
        "required": parameter.default is parameter.empty,
    }
    type_name, _, item_type = (
        parameter.annotation.removesuffix(" | None").rstrip("]").partition("[")
    )
    if type_name == "StreamOptions":
        follow_options = StreamOptions(follow=True)
        parser.add_argument(
            "--follow",
            action="store_const",
            const=follow_options,
            help="run until stopped",
            **kwargs,
        )
    elif type_name == "bool":
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif type_name in ("Mapping", "Assignments"):
        parser.add_argument(flag, type=json.loads, metavar="JSON", **kwargs)
    elif item_type:
        parser.add_argument(
            flag, type=_ARG_CONVERTERS.get(item_type, str), nargs="*", **kwargs
        )
    else:
        parser.add_argument(flag, type=_ARG_CONVERTERS.get(type_name, str), **kwargs)
