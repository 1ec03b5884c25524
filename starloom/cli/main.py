"""Parse the command line, run one command, and report success or failure in the exit code."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from starloom.cli.commands import COMMANDS
from starloom.session import build_session
from starloom.settings import DeploymentConfig, read_settings

log = logging.getLogger("starloom")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a sales warehouse job."
    )
    parser.add_argument("--settings", default="site.toml", help="default: %(default)s")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the date to take as today",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return 0 on success or 1 on failure."""
    arguments = vars(build_parser().parse_args(argv))
    name, settings_file, today = map(arguments.pop, ("command", "settings", "as_of"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = read_settings(settings_file)
        COMMANDS[name].run(
            DeploymentConfig(build_session(), settings, today), **arguments
        )
    except Exception:
        log.exception("%s failed", name)
        return 1
    log.info("%s succeeded", name)
    return 0
