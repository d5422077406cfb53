"""Run any job from the command line: ``python -m coachyard JOB SOURCE [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from coachyard.catalog import jobs
from coachyard.session import build_session
from coachyard.streaming.runner import TriggerConfig


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for its keyword arguments."""
    parser = argparse.ArgumentParser(prog="coachyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("source", help="an export, or the output of an earlier job")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, TriggerConfig):
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval", help="keep running at this pace, like '1 minute'"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is None:
            parser.add_argument(flag, metavar="PATH")
        else:
            arg_type = type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format, num_rows = (
        options.pop(key) for key in ("job", "save", "format", "show")
    )
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    result_df = jobs()[job_name](build_session(), **options)
    if output_path is None:
        result_df.show(num_rows, truncate=False)
    else:
        result_df.write.save(output_path, format=file_format, header=True)
