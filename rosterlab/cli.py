"""Run a job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from rosterlab import plans
from rosterlab.reporting import LOG
from rosterlab.session import build_session
from rosterlab.settings import Settings

# Command-line options, added only to jobs that have a parameter of the same name.
_JOB_OPTIONS = {
    "output": {"help": "folder for the tables, reports and state that the job stores"},
    "saved": {
        "help": "output folder of an earlier job, whose boards or models are used"
    },
    "seasons": {"type": int, "nargs": "+", "help": "the seasons to read"},
    "every": {"help": "keep following the feed at this interval, such as '10 seconds'"},
    "n_deliveries": {
        "type": int,
        "help": "spans of delivery time to merge one after another",
    },
    "position": {"help": "QB, RB, WR, TE or ALL"},
    "sort_by": {"help": "vor or ex_value"},
    "name": {"help": "list only players whose name contains this text"},
    "show_drafted": {"action": "store_true", "help": "list drafted players too"},
    "seed": {"type": int, "help": "decides which rows are drawn"},
}


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.add_argument(
        "data_dir", nargs="+", help="folders; the first that has a table gives it"
    )
    subparser.add_argument(
        "--master", default=None, help="Spark master, such as 'local[*]'"
    )
    subparser.add_argument("--show", type=int, default=30, help="result rows to print")
    subparser.add_argument(
        "--export", default=None, help="new folder for the result, as Parquet"
    )
    parameters = inspect.signature(job).parameters
    for name, option in _JOB_OPTIONS.items():
        if name in parameters:
            subparser.add_argument(_flag(name), **option)
    if "settings" in parameters:
        group = subparser.add_argument_group("settings")
        for field in fields(Settings):
            is_list = isinstance(field.default, tuple)
            group.add_argument(
                _flag(field.name),
                type=type(field.default[0] if is_list else field.default),
                nargs="+" if is_list else None,
                help=f"default: {field.default}",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="rosterlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in plans.__all__:
        job = getattr(plans, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv` and print or export its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    options = {name: args[name] for name in _JOB_OPTIONS if name in args}
    if overrides := {
        field.name: args[field.name] for field in fields(Settings) if field.name in args
    }:
        try:
            options["settings"] = Settings(
                **{
                    name: tuple(v) if isinstance(v, list) else v
                    for name, v in overrides.items()
                }
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    result_df = getattr(plans, args["job"])(
        build_session(args["master"]), args["data_dir"], **options
    )
    if args["export"]:
        result_df.write.parquet(args["export"])
    else:
        result_df.show(args["show"], truncate=40)
