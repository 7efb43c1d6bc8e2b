"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from datetime import date

from martwright import catalog
from martwright.plans.ingest.loading import land_exports
from martwright.plans.model.build import build_star_schema
from martwright.plans.profile.jobs import profile_all_sources, publish_profile_charts
from martwright.plans.profile.undeclared import profile_undeclared_csv
from martwright.session import build_session
from martwright.sources.stored import read_table
from martwright.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def main(argv: Sequence[str] | None = None, jobs: Iterable[catalog.Job] = ()) -> None:
    """Run the job specified in ``argv`` and show or save its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    n_rows = args.pop("show")
    if "files_per_batch" in args:
        stream_options = {name: args.pop(name) for name in vars(DEFAULT_OPTIONS)}
        args["options"] = StreamOptions(**stream_options)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=40)


def build_parser(jobs: Iterable[catalog.Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the marketplace jobs."""
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or _get_marketplace_jobs():
        subparser = subparsers.add_parser(
            job.__name__,
            help=catalog.summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", ""),
        )
        _add_arguments(subparser, job)
    return parser


def _get_marketplace_jobs() -> list[catalog.Job]:
    return [
        land_exports,
        profile_all_sources,
        publish_profile_charts,
        profile_undeclared_csv,
        build_star_schema,
        read_table,
        *catalog.get_batch_jobs().values(),
        *catalog.STREAMING_JOBS.values(),
    ]


def _add_arguments(parser: argparse.ArgumentParser, job: catalog.Job) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, StreamOptions):
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--interval", help='keep running and poll, such as "1 minute"'
            )
            parser.add_argument("--state-partitions", type=int)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            parse = {int: int, float: float, date: date.fromisoformat}.get(
                type(default), str
            )
            parser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="default: 20"
    )
