"""Command-line interface for running jobs. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType

from paperpulse.jobs import Job, all_jobs
from paperpulse.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paperpulse").setLevel(logging.INFO)
    result = job(session_builder(f"paperpulse {job.__name__}").getOrCreate(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paperpulse", description="Find trends in scholarly papers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder of input tables")
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or print some rows"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_kwargs(parameter.annotation),
            )


def _argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if typing.get_origin(annotation) in (UnionType, typing.Union):
        (annotation,) = (
            arg for arg in typing.get_args(annotation) if arg is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*"}
    return {"type": date.fromisoformat if annotation is date else annotation}
