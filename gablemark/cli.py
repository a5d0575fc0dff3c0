"""Command-line interface: ``python -m gablemark <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from gablemark.commands import COMMANDS
from gablemark.monitoring.gate import ReleaseBlocked
from gablemark.session import get_session
from gablemark.sources.tables import write_rows

log = logging.getLogger("gablemark")

EXIT_BAD_INPUT = 2
EXIT_BLOCKED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit code."""
    args = vars(_parser().parse_args(argv))
    command, output_path, num_rows = (
        args.pop(name) for name in ("command", "out", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = command(get_session(f"gablemark {command.__name__}"), **args)
    except ReleaseBlocked as exc:
        log.error("release blocked: %s", exc)
        return EXIT_BLOCKED
    except (FileNotFoundError, LookupError) as exc:
        log.error("%s", exc)
        return EXIT_BAD_INPUT
    if result_df is not None and output_path is not None:
        write_rows(result_df, output_path)
    elif result_df is not None:
        result_df.show(num_rows, truncate=False)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gablemark", description="Housing-market jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_cli_argument(subparser, parameter)
        subparser.add_argument(
            "--out", help="a new folder for the result: Parquet, .csv or .json"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to show"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif default is parameter.empty:
        parser.add_argument(option, required=True)
    elif default is None:
        parser.add_argument(option)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(option, nargs="*", default=default)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
