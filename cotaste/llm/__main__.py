"""Command-line interface for the text operators: ``python -m cotaste.llm <query> <data_dir> <output>``."""

import argparse
import inspect

from cotaste.llm import queries
from cotaste.session import get_job_session
from cotaste.sources.filesystem import validate_output_paths


def main() -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: func
        for name, func in functions
        if inspect.getfullargspec(func).args == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="cotaste.llm",
        description="Apply a text operator to a folder of tables and write its result as a Parquet table.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = get_job_session(f"cotaste {args.query}")
    validate_output_paths(spark, args.output)
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
