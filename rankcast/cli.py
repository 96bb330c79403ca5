"""The command line: ``python -m rankcast <command>``, or the same through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.colleges import COLLEGE_TYPES
from rankcast.functions.statistics import format_metrics
from rankcast.ml.trees import ForestSettings
from rankcast.operators.trends import build_program_catalog
from rankcast.plans.end_to_end import STAGES, ForecastRun
from rankcast.plans.forecast import read_measures
from rankcast.plans.history import read_history
from rankcast.plans.load import LoadMode, load_folder
from rankcast.plans.scorecard import score_forecasts
from rankcast.plans.scrape import scrape_to_folder
from rankcast.plans.trends import save_trend_view
from rankcast.queries import inputs
from rankcast.session import build_session
from rankcast.settings import LAST_SEASON, Cohort, HistoryRules, Split, Target
from rankcast.sources.retention import find_unreferenced_folders
from rankcast.sources.warehouse import Warehouse
from rankcast.streaming.intake import watch_snapshots
from rankcast.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A faulty argument or location ends it with a one-line message."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rankcast").setLevel(logging.INFO)
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def scrape(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn a Parquet table of stored pages into a tree of snapshot files."""
    pages = scrape_to_folder(spark, arguments.pages, arguments.root, arguments.failures)
    _print_rows(pages.groupBy("status").count())


def load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a tree of snapshot files into a warehouse."""
    load_folder(
        Warehouse(spark, arguments.warehouse), arguments.root, LoadMode(arguments.mode)
    )


def watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep loading the snapshot files that appear in a tree."""
    warehouse = Warehouse(spark, arguments.warehouse)
    watch_snapshots(
        warehouse, arguments.root, Pace(arguments.interval)
    ).awaitTermination()


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Go from snapshot files to the forecast, skipping the stages that are up to date."""
    cohort = Cohort(arguments.gender, arguments.seat_type, tuple(arguments.quotas))
    job = ForecastRun(
        Warehouse(spark, arguments.warehouse),
        arguments.root,
        rules=HistoryRules(cohort, arguments.excluded_name or None),
        split=Split(tuple(arguments.train_years), arguments.test_year),
        forest=_build_forest_settings(arguments),
        target=Target(arguments.year, arguments.round),
    )
    job.run(arguments.until)
    if STAGES.index(arguments.until) >= STAGES.index("model"):
        measures = read_measures(spark, job.location("model")).first()
        print(
            format_metrics(
                f"hold-out year {arguments.test_year}, in z-scores", measures
            )
        )
    print(job.location(arguments.until))


def scorecard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Remake both forecasts for a past season from a folder of tables, and show their errors."""
    star = inputs.read_star_schema(spark, arguments.data_dir)
    target = Target(arguments.year, arguments.round)
    score_forecasts(star, arguments.output, target, _build_forest_settings(arguments))


def unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders of a warehouse's tables that can be deleted while no job uses it."""
    for folder in find_unreferenced_folders(Warehouse(spark, arguments.warehouse)):
        print(folder)


def branches(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the programs of an exported history with their branch numbers."""
    _print_rows(
        build_program_catalog(read_history(spark, arguments.history)).orderBy(
            "branch_number"
        )
    )


def trend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Save and show one trend view of an exported history."""
    view = arguments.college_type, arguments.branch_number, arguments.rank
    points = save_trend_view(spark, arguments.history, arguments.folder, *view)
    _print_rows(points.orderBy("college_name", "year"))


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Save the result of a ready-made query, such as standings.biggest_movers, as Parquet."""
    arguments.name(spark, arguments.data_dir).write.parquet(arguments.output)


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"rankcast.queries.{name}")
    except (AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"no query {name}; expected <module>.<query>"
        ) from None


def _print_rows(rows: DataFrame) -> None:
    """Print all rows, separated by tabs. They are fetched one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_forest_settings(arguments: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        *(getattr(arguments, setting.name) for setting in fields(ForestSettings))
    )


def _add_forecast_options(options: argparse.ArgumentParser, target: Target) -> None:
    options.add_argument("--year", type=int, default=target.year)
    options.add_argument("--round", type=int, default=target.round)
    for setting in fields(ForestSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        options.add_argument(flag, type=setting.type, default=setting.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankcast")
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(location)
        return options

    add(scrape, "pages", "root", "failures")
    add(load, "root", "warehouse").add_argument(
        "--mode",
        choices=[mode.value for mode in LoadMode],
        default=LoadMode.NEW_FILES.value,
    )
    add(watch, "root", "warehouse").add_argument("--interval", default="1 minute")
    add(unused, "warehouse")

    options = add(run, "root", "warehouse")
    options.add_argument("--until", choices=STAGES[1:], default=STAGES[-1])
    options.add_argument("--gender", default=Cohort.gender)
    options.add_argument("--seat-type", default=Cohort.seat_type)
    options.add_argument("--quotas", nargs="+", default=Cohort.quotas)
    options.add_argument("--excluded-name", default=HistoryRules.excluded_name)
    options.add_argument(
        "--train-years", type=int, nargs="+", default=Split.train_years
    )
    options.add_argument("--test-year", type=int, default=Split.test_year)
    _add_forecast_options(options, Target())
    _add_forecast_options(add(scorecard, "data_dir", "output"), LAST_SEASON)

    add(branches, "history")
    options = add(trend, "history", "folder")
    options.add_argument("--college-type", choices=COLLEGE_TYPES, required=True)
    options.add_argument("--branch-number", type=int, required=True)
    options.add_argument("--rank", type=int, required=True)

    options = add(query)
    options.add_argument("name", type=_named_query)
    options.add_argument("data_dir")
    options.add_argument("output")
    return parser
