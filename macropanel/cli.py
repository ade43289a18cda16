"""Command-line interface: ``python -m macropanel <query or job> --data-dir <folder> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from macropanel.jobs import batch, build, load, publishing, reports
from macropanel.queries import analytics, dashboards, feed, statistics, warehouse
from macropanel.session import build_session
from macropanel.sources.files import write_parquet
from macropanel.streaming import feeds

_MODULES = (
    load,
    build,
    publishing,
    batch,
    reports,
    feeds,
    feed,
    warehouse,
    dashboards,
    analytics,
    statistics,
)

# Marts are stored unsorted. These sort keys order the preview, which only needs a top-N rather than a full sort.
_SORT_COLUMNS = {
    "country_summary": ("rank_gdp_per_capita", "country_code"),
    "report_country_summary": ("rank_gdp_per_capita", "country_code"),
    "ingest_and_build_job": ("rank_gdp_per_capita", "country_code"),
    "global_trend": ("year",),
    "report_global_trend": ("year",),
    "cohort_comparison": ("year", "latam_rank_health_score", "country_code"),
}


def commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, streams and queries by name: public functions that take ``(spark, data_dir)`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _read_json_file(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if isinstance(parameter.default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif isinstance(parameter.default, tuple):
        subparser.add_argument(flag, nargs="*", default=parameter.default)
    elif parameter.name == "properties":
        # Read from a file to keep credentials out of the process list.
        subparser.add_argument(flag, type=_read_json_file, metavar="JSON_FILE")
    else:
        subparser.add_argument(
            flag,
            default=parameter.default,
            required=parameter.default is parameter.empty,
        )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``commands``, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="macropanel", description="Panel analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in commands(modules).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result to FOLDER/<command> as Parquet",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("command")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("macropanel").setLevel(logging.INFO)
    result = commands(modules)[name](build_session(), **options)
    if save_dir:
        result = write_parquet(result, f"{save_dir}/{name}")
    if name in _SORT_COLUMNS:
        result = result.orderBy(*_SORT_COLUMNS[name])
    result.show(30, truncate=40)
