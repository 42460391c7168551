"""Command-line interface: one subcommand per job, with input paths and an output directory."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapsewatch.cli import batch, streams
from lapsewatch.cli.job import OPTIONS, Command, Job
from lapsewatch.session import build_session

logger = logging.getLogger(__name__)

COMMANDS = {
    name.replace("_", "-"): member
    for module in (batch, streams)
    for name, member in vars(module).items()
    if isinstance(member, Command)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "lapsewatch",
        description="Churn analytics jobs on Spark.",
        epilog="An argument @FILE stands for the options in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command.action)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in command.options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected command and block until it finishes."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    start_time = time.monotonic()
    if query := COMMANDS[options.command].action(
        Job(spark or build_session(), options)
    ):
        query.awaitTermination()
    logger.info(
        "Finished %s in %.0f seconds", options.command, time.monotonic() - start_time
    )
