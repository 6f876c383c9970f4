"""Command-line interface: ``python -m cotaste <command> ...`` or ``spark-submit cotaste/__main__.py <command> ...``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs import full_run, stages
from cotaste.plans import (
    deliveries,
    files,
    graphs,
    learned,
    lists,
    related,
    reports,
    steps,
    streams,
)
from cotaste.scaling.staging import staging_scope
from cotaste.schemas import SchemaError
from cotaste.session import get_job_session
from cotaste.sources.filesystem import validate_output_paths
from cotaste.sources.textfiles import MalformedLineError
from cotaste.streaming.replay import ChangedInputError

JOBS = {
    "run": full_run.recommend_from_files,
    "resume": full_run.resume_run,
    "profiles": stages.profiles_job,
    "cooccurrence": stages.cooccurrence_job,
    "scores": stages.scoring_job,
    "recommendations": stages.recommendations_job,
    "load-ratings": stages.load_ratings,
}

# argparse settings for the jobs' keyword-only parameters.
_OPTIONS = {
    "quarantine": {
        "help": "table for malformed lines (default: beside the last output)"
    },
    "history": {"help": "watch history file (default: the ratings)"},
    "strict": {"help": "fail on a malformed line", "action": "store_true"},
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``cotaste.plans``, keyed by name."""
    return {
        name: function
        for module in (
            lists,
            related,
            reports,
            graphs,
            learned,
            steps,
            files,
            deliveries,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    work_dir: str | None = None,
    label: str | None = None,
) -> None:
    """Run a named query on a directory of tables and write its result as a Parquet table."""
    query = get_named_queries()[name]
    validate_output_paths(spark, output)
    options = {"out_dir": work_dir, "label": label}
    query_kwargs = {
        option: options[option]
        for option in inspect.signature(query).parameters
        if option in options
    }
    with staging_scope():
        query(spark, data_dir, **query_kwargs).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors are reported on one line, without a stack trace."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return 0
    job = run_query if command == "query" else JOBS[command]
    try:
        result = job(get_job_session(f"cotaste {command}"), **options)
    except (
        FileExistsError,
        MalformedLineError,
        ChangedInputError,
        SchemaError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cotaste", description="Item-to-item recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                job_parser.add_argument(
                    f"--{parameter.name}", **_OPTIONS[parameter.name]
                )
            else:
                job_parser.add_argument(parameter.name)
    query = subparsers.add_parser(
        "query",
        help=_get_doc_summary(run_query),
        description=_get_doc_summary(run_query),
    )
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument("data_dir")
    query.add_argument("output")
    query.add_argument(
        "--work-dir",
        help="where to keep the query's models, stores and quarantine (default: not kept)",
    )
    query.add_argument(
        "--label",
        help="the name under which a delivery is applied once (default: its digest)",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
