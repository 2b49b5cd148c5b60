"""Command-line interface for loading deliveries and running named queries or the full study."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline import plans
from touchline.jobs.loading import load_export
from touchline.jobs.study import StudyError, conduct_study
from touchline.runtime import DEFAULT_SEED, build_session
from touchline.sources.exports import RATING_EXPORT, VERDICT_EXPORT
from touchline.sources.files import read_lines

_MAX_DISPLAY_ROWS = 50
_EXPORTS = {"ratings": RATING_EXPORT, "verdicts": VERDICT_EXPORT}
_LOCATION_HELP = "delivered text files, or a .parquet table of their lines"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``touchline.plans`` that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = member
    return queries


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _list(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        parser.error(f"there is no query named {options.name}; see 'touchline list'")
    query_kwargs = {
        name: getattr(options, name)
        for name in ("folder", "files")
        if getattr(options, name)
    }
    for name in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{options.name} takes no --{name}")
    result_df = query(_create_session(options), options.data, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _load(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    store = load_export(
        read_lines(_create_session(options), options.files),
        _EXPORTS[options.export],
        options.folder,
    )
    print(f"files: {store.appended('ledger').select('file_name').distinct().count()}")
    for table in ("accepted", "quarantine"):
        print(f"{table}: {store.appended(table).count()}")


def _study(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    try:
        counts = conduct_study(
            _create_session(options),
            options.ratings,
            options.verdicts,
            options.folder,
            options.seed,
        )
    except StudyError as error:
        parser.exit(1, f"The study stopped. {error}\n")
    counts.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Scouting analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the named queries").set_defaults(run=_list)

    query_cmd = subparsers.add_parser("query", help="run a named query")
    query_cmd.add_argument("name")
    query_cmd.add_argument("--data", required=True, help="folder with the input tables")
    query_cmd.add_argument(
        "--folder",
        help="where a query that keeps tables keeps them, so that a rerun finds them",
    )
    query_cmd.add_argument(
        "--files", help=f"for a query that loads an export: {_LOCATION_HELP}"
    )
    query_cmd.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query_cmd.set_defaults(run=_query)

    load_cmd = subparsers.add_parser(
        "load", help="append newly delivered files to a typed table"
    )
    load_cmd.add_argument("export", choices=_EXPORTS)
    load_cmd.add_argument("--files", required=True, help=_LOCATION_HELP)
    load_cmd.add_argument(
        "--folder", required=True, help="folder of the typed table and its quarantine"
    )
    load_cmd.set_defaults(run=_load)

    study_cmd = subparsers.add_parser("study", help="run or continue the whole study")
    study_cmd.add_argument("--ratings", required=True, help=_LOCATION_HELP)
    study_cmd.add_argument("--verdicts", required=True, help=_LOCATION_HELP)
    study_cmd.add_argument(
        "--folder", required=True, help="folder for the study's tables"
    )
    study_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    study_cmd.set_defaults(run=_study)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options.run(options, parser)
