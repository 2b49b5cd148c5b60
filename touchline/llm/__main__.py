"""CLI for the corpus queries: ``python -m touchline.llm NAME --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from touchline.llm import queries
from touchline.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m touchline.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    options = parser.parse_args(argv)
    queries_by_name[options.name](
        build_session(options.master), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
