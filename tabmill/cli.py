"""Run a job from the command line: ``tabmill JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from tabmill.operators.preparation import MISSING_STRATEGIES
from tabmill.plans.catalog import JOBS, Job
from tabmill.runtime import build_session
from tabmill.sources.csv_tables import MULTILINE_SETTING
from tabmill.sources.reports import Outputs


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabmill", description="Run one of the ready-made jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--multiline-csv",
            action="store_true",
            help="input CSV fields may hold line breaks",
        )
        job_params = inspect.signature(job).parameters
        if "missing" in job_params:
            default = job_params["missing"].default
            subparser.add_argument(
                "--missing", choices=MISSING_STRATEGIES, default=default
            )
        if "single_file" in job_params:
            subparser.add_argument(
                "--single-file", action="store_true", help="predictions as one file"
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job and write the returned DataFrame to ``<output>/result``."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabmill").setLevel(logging.INFO)

    spark = build_session(args.master)
    job = jobs[args.job]
    if args.multiline_csv:
        spark.conf.set(MULTILINE_SETTING, "true")
    options = vars(args) | {"output_dir": args.output}
    job_kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(spark, args.input, **job_kwargs)
    Outputs(spark, args.output, args.job).write("result", result).show()
