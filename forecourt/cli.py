"""Command-line interface: ``python -m forecourt JOB DATA_DIR [options]``.

Each job's options are generated from its function's keyword arguments, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from forecourt.errors import InvalidInputError, MissingTable
from forecourt.jobs import discover_jobs
from forecourt.session import build_session
from forecourt.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either print its result or write it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job, master, num_rows, output_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except (InvalidInputError, MissingTable) as error:
        raise SystemExit(f"forecourt: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Used-vehicle market jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        kwargs = _argument_kwargs(parameter)
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        float: {"type": float},
        float | None: {"type": float},
        Sequence[str]: {"nargs": "+"},
        Sequence[float]: {"nargs": "+", "type": float},
        Database | None: {"type": _load_database_config, "metavar": "JSON_FILE"},
    }
    return kwargs_by_type.get(parameter.annotation, {})


def _load_database_config(path: str) -> Database:
    """Load connection settings from a JSON file, keeping credentials out of the process list."""
    with open(path, encoding="utf-8") as file:
        return Database(**json.load(file))
