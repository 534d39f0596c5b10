"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators.rules import RULE_SETS
from gigledger.plans import (
    acquisition,
    backfill,
    end_to_end,
    prediction,
    refresh,
    reporting,
    revisits,
    transformation,
    validation,
)
from gigledger.queries.catalog import QUERIES
from gigledger.session import build_session
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.streaming import listings, monitoring
from gigledger.streaming.running import DEFAULT_TRIGGER, TriggerConfig

LOCATION_ENDINGS = ("_path", "_folder")

Job = Callable[..., DataFrame | bool | list[int] | None]

JOBS: dict[str, Job] = {
    "scrape": acquisition.scrape,
    "plan-crawl": acquisition.plan_crawl,
    "export-raw": acquisition.export_raw,
    "clean-scraped": transformation.clean_scraped,
    "clean-folder": transformation.clean_folder,
    "clean-table": transformation.clean_table,
    "mend": transformation.mend_table,
    "reload-edition": transformation.reload_edition,
    "backfill": backfill.backfill,
    "start-table": refresh.start_clean_table,
    "refresh-table": refresh.refresh_clean_table,
    "check": validation.check_table,
    "check-user-rules": validation.check_user_rules,
    "scorecard": validation.record_scorecard,
    "publish-valid": validation.publish_valid,
    "propose-rules": validation.propose_rules,
    "release": validation.release,
    "pages-to-report": end_to_end.pages_to_report,
    "load-listings": revisits.load_listings,
    "merge-updates": revisits.merge_updates,
    "write-history": revisits.write_history,
    "export-model": reporting.export_star_schema,
    "write-genre-map": reporting.write_genre_map,
    "update-sketches": reporting.update_sketches,
    "propose-genres": prediction.propose_genres,
    "estimate-prices": prediction.estimate_prices,
    "estimate-sellouts": prediction.estimate_sellouts,
    "clean-arrivals": listings.clean_arrivals,
    "track-latest": listings.track_latest,
    "track-venues": listings.track_venues,
    "track-status": listings.track_status,
    "track-days": monitoring.track_days,
    "track-links": monitoring.track_links,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments) and show its first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gigledger").setLevel(logging.INFO)
    job_kwargs = {
        name: _value(name, options) for name in _get_job_parameters(options.job)
    }
    _validate_paths_disjoint(job_kwargs)
    result = options.job(
        build_session(options.master, dict(options.conf)), **job_kwargs
    )
    if isinstance(result, DataFrame):
        result.show(options.show, truncate=40)
    elif result is not None:
        print(result)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a named query on a directory of tables, optionally writing to a new ``output`` path."""
    result = QUERIES[name](spark, data_dir)
    if not output:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each job's arguments and help from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="gigledger")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting, which wins over the package's own defaults",
    )
    parser.add_argument(
        "--show", type=int, default=25, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, job in JOBS.items():
        subparser = add_command(name, job)
        for parameter in _get_job_parameters(job).values():
            _add_argument(subparser, parameter)

    query_help = "\n".join(
        f"  {name}: {_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    subparser = add_command("query", run_query, f"queries:\n{query_help}")
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument("--output")
    return parser


def _validate_paths_disjoint(job_kwargs: Mapping[str, object]) -> None:
    """Reject equal or nested paths, since overwriting an output would delete anything inside it."""
    paths = {
        name: PurePosixPath(value)
        for name, value in job_kwargs.items()
        if name.endswith(LOCATION_ENDINGS) and value is not None
    }
    for child, parent in permutations(paths, 2):
        if paths[child].is_relative_to(paths[parent]):
            raise SystemExit(f"{child} must lie outside {parent}.")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter for name, parameter in parameters.items() if name != "spark"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = int if parameter.annotation == "int" else str
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "naming":
        parser.add_argument(
            "--series-tag", default=DEFAULT_NAMING.series_tag, help="cut from titles"
        )
        parser.add_argument(
            "--excluded-names",
            nargs="*",
            default=DEFAULT_NAMING.excluded_names,
            help="titles to drop",
        )
        parser.add_argument(
            "--strict-lineups", action="store_true", help="split at whole words"
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, default=DEFAULT_TRIGGER.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
    elif parameter.annotation.startswith(("Sequence[int]", "Sequence[str]")):
        arg_type = int if "int" in parameter.annotation else str
        parser.add_argument(flag, nargs="*", type=arg_type, default=parameter.default)
    elif parameter.name == "rules":
        parser.add_argument("--rules", choices=RULE_SETS, default="all")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        parser.add_argument(flag, type=arg_type, default=parameter.default)


def _value(name: str, options: argparse.Namespace) -> object:
    if name == "naming":
        return NamingConfig(
            options.series_tag, tuple(options.excluded_names), options.strict_lineups
        )
    if name == "pace":
        return TriggerConfig(options.files_per_batch, options.interval)
    if name == "rules":
        return RULE_SETS[options.rules]
    return getattr(options, name)
