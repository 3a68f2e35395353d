"""Command-line interface: ``python -m loamline JOB --data-dir FOLDER [options]``.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from loamline.jobs import TOPICS, Job, Topics, index_jobs_by_name
from loamline.plans.loading import STOPPED
from loamline.schemas import SchemaError
from loamline.session import build_session
from loamline.sources.database import Database

# Exit codes. argparse uses 2 for usage errors.
EXIT_SUCCESS = 0
EXIT_BAD_TABLE = 1
EXIT_DELIVERIES_STOPPED = 3

# For jobs that report per delivery, the SQL predicate that matches stopped deliveries.
_STOPPED_CONDITIONS = {
    "load_all_deliveries": f"status = '{STOPPED}'",
    "load_drop_folder": f"status = '{STOPPED}'",
    "repair_and_reload": f"status = '{STOPPED}'",
    "gate_summary": "NOT passes",
}

_FOLDER_HELP = {
    "data_dir": "the folder of the input tables",
    "output_dir": "the folder for the tables that the job writes",
    "drop_dir": "a folder of xlsx files, named as registered or <delivery_id>.xlsx",
    "lists_dir": "a folder of sample lists, as CSV or xlsx files",
    "exports_dir": "the folder that the lists were exported to, if they have left it",
    "landing_dir": "the folder with a subfolder of arriving Parquet files per streamed table",
}


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> int:
    """Parse the arguments, run the selected job from ``topics`` and return the exit code."""
    options = build_parser(topics).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loamline").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    job = index_jobs_by_name(topics)[options.job]
    try:
        result_df = job(spark, **_build_job_arguments(job, options))
    except (SchemaError, AnalysisException) as error:
        print(f"{options.job}: {error}", file=sys.stderr)
        return EXIT_BAD_TABLE

    if options.result_dir:
        result_df.write.parquet(options.result_dir)
    else:
        result_df.show(options.show, truncate=False)
    return (
        EXIT_DELIVERIES_STOPPED
        if _has_stopped_deliveries(options.job, result_df)
        else EXIT_SUCCESS
    )


def build_parser(topics: Topics) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loamline",
        description="Run a Spark job on the tables in a folder.",
        epilog=_format_job_list(topics),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for name, job in index_jobs_by_name(topics).items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        for parameter in _get_job_parameters(job):
            _add_job_option(subparser, parameter)
        _add_shared_options(subparser)
    return parser


def _format_job_list(topics: Topics) -> str:
    lines = []
    for topic, jobs in topics.items():
        summaries = (
            f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
        lines += [f"{topic}:", *summaries, ""]
    return "\n".join(lines)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    is_required = parameter.default is parameter.empty
    if parameter.name == "database":
        subparser.add_argument("--jdbc-url", required=is_required, help="the database")
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a file of NAME=VALUE lines, such as the password",
        )
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    else:
        subparser.add_argument(
            option,
            type=int if parameter.annotation in (int, int | None) else str,
            required=is_required,
            default=None if is_required else parameter.default,
            help=_FOLDER_HELP.get(parameter.name),
        )


def _add_shared_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("options of all jobs")
    group.add_argument(
        "--result-dir", help="write the returned rows to this new Parquet folder"
    )
    group.add_argument(
        "--show", type=int, default=20, help="or else print this many of them"
    )
    group.add_argument("--master", help="the Spark master, when not under spark-submit")
    group.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )


def _build_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, object]:
    names = (parameter.name for parameter in _get_job_parameters(job))
    return {
        name: _build_database(options) if name == "database" else getattr(options, name)
        for name in names
    }


def _build_database(options: argparse.Namespace) -> Database | None:
    if not options.jdbc_url:
        return None
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    return Database(
        options.jdbc_url, dict(_setting(line) for line in lines if line.strip())
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting must read NAME=VALUE")
    return name.strip(), value


def _has_stopped_deliveries(job_name: str, result_df: DataFrame) -> bool:
    return (
        job_name in _STOPPED_CONDITIONS
        and not result_df.filter(_STOPPED_CONDITIONS[job_name]).isEmpty()
    )
