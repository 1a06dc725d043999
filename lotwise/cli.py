"""Command-line interface: ``python -m lotwise JOB --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lotwise.jobs import JOBS
from lotwise.session import build_session
from lotwise.sources.warehouse import Warehouse


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run a job and show its first result rows, or list the available jobs if none is given."""
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    writes_output = "output_dir" in job_params
    if not args.data:
        parser.error("--data is required")
    if writes_output and not args.output:
        parser.error(f"{args.job} stores its work, so --output is required")
    options = {
        "names": args.transform,
        "files_per_batch": args.files_per_batch,
        "predictions_from": args.predictions_from,
    }
    options = {name: value for name, value in options.items() if value is not None}
    if not options.keys() <= job_params.keys():
        parser.error(f"{args.job} does not take that option")
    if writes_output:
        options["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(spark, args.data, **options)
    if args.output and not writes_output:
        result = (
            Warehouse(spark, args.output).table(f"reports/{args.job}").replace(result)
        )
    result.show(args.show)


def _build_parser(names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwise", description="Mass appraisal of property on Apache Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=names,
        metavar="JOB",
        help="the job to run; without one, list them",
    )
    parser.add_argument("--data", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="the warehouse folder; a report is stored there as reports/JOB"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--transform",
        action="append",
        metavar="NAME",
        help="a stored transform to run; may repeat",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the size of a stream's micro-batches",
    )
    parser.add_argument(
        "--predictions-from",
        metavar="WAREHOUSE",
        help="use the price model's stored predictions",
    )
    return parser
