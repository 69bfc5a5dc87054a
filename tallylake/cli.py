"""Command-line interface that exposes every function in ``tallylake.commands`` as a subcommand.

Positional parameters become positional arguments, and keyword-only parameters become options.
"""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from tallylake.commands import COMMANDS, Location
from tallylake.session import build_session

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    run(
        build_parser(
            "tallylake", "Jobs of a lake of mobile-money transactions.", COMMANDS
        ),
        argv,
    )


def run(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run one command and print its report, if any, as JSON."""
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    param_types = inspect.get_annotations(command)
    locations = [
        value.rstrip("/")
        for name, value in arguments.items()
        if param_types[name] is Location
    ]
    if len(set(locations)) < len(locations):
        parser.error(
            "one location is given twice, so the job would write over its own data"
        )
    report = command(build_session(master), **arguments)
    if report is not None:
        print(json.dumps(report, indent=2, default=str))


def build_parser(
    program: str, description: str, commands: Sequence[Callable[..., Any]]
) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_get_argument_options(parameter.annotation)
                )
            else:
                subparser.add_argument(
                    parameter.name, **_get_argument_options(parameter.annotation)
                )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if NoneType in get_args(annotation):
        return _get_argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is list:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _CONVERTERS.get(annotation, annotation)}
