"""Command-line interface with one subcommand per public function in ``commands``.

Positional parameters become positional arguments, and keyword-only parameters become options. The
exit code is 1 if the job reports a failure.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterfold.commands import (
    building,
    learning,
    loading,
    snapshots,
    streams,
    syncing,
    tables,
)
from rosterfold.plans.outcome import Outcome
from rosterfold.session import get_session

COMMANDS: dict[str, Callable[..., Outcome | DataFrame | StreamingQuery]] = {
    name.replace("_", "-"): member
    for module in (loading, building, snapshots, syncing, learning, streams, tables)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_MAX_DISPLAY_ROWS = 30


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command, eval_str=True).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if parameter.kind != parameter.KEYWORD_ONLY:
        is_list = typing.get_origin(parameter.annotation) is list
        parser.add_argument(parameter.name, nargs="+" if is_list else None)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type is datetime:
        now = datetime.now(timezone.utc)
        help_text = "ISO 8601, in UTC unless stated (default: now)"
        parser.add_argument(
            option, type=datetime.fromisoformat, default=now, help=help_text
        )
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterfold")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in _get_cli_parameters(command):
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command, print its result and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = COMMANDS[args.pop("command")](get_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0

    job_result = Outcome(result) if isinstance(result, DataFrame) else result
    if job_result.rows is not None:
        job_result.rows.show(_MAX_DISPLAY_ROWS, truncate=40)
    if job_result.figures:
        print(json.dumps(job_result.figures, indent=2))
    for failure in job_result.failures:
        print(f"failed: {failure}", file=sys.stderr)
    return 1 if job_result.failures else 0
