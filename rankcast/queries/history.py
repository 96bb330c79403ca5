"""Queries that build the history and other feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import leak_free
from rankcast.operators.history import RoundLookup, build_history, diff_history
from rankcast.operators.name_variants import merge_name_variants
from rankcast.operators.segments import series_features
from rankcast.operators.yearly import yearly_means
from rankcast.plans.end_to_end import ForecastRun
from rankcast.plans.history import (
    HISTORY_TABLE,
    export_history,
    read_history,
    refresh_history,
    store_history,
)
from rankcast.queries import inputs
from rankcast.schemas import PERIOD_COLUMNS
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import read_input


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort's cut-offs with their eight features, and read the export back."""
    location = new_scratch_path(spark, "history")
    export_history(inputs.read_star_schema(spark, data_dir), location)
    return read_history(spark, location)


def history_features_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history using each round's first loaded row for lookups, regardless of segment."""
    return build_history(
        inputs.read_star_schema(spark, data_dir), lookup=RoundLookup.FIRST_ROW
    )


def history_across_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history with each college's name variants merged under its first name."""
    return build_history(merge_name_variants(inputs.read_star_schema(spark, data_dir)))


def snapshots_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from snapshot files through flat table and star schema to history export."""
    job = ForecastRun(
        inputs.create_warehouse(spark), inputs.unpack_snapshot_files(spark, data_dir)
    )
    job.run(until="history")
    return read_history(spark, job.location("history"))


def history_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history without the latest round, add it incrementally, and return the diff."""
    star = inputs.read_star_schema(spark, data_dir)
    year, round_number = star.rankings.agg(F.max(F.struct(*PERIOD_COLUMNS))).first()[
        0
    ] or (0, 0)
    is_latest_round = (F.col("year") == year) & (F.col("round") == round_number)

    warehouse = inputs.create_warehouse(spark, sized_for=star.rankings)
    with warehouse.begin() as transaction:
        store_history(
            transaction, star._replace(rankings=star.rankings.filter(~is_latest_round))
        )
    before = warehouse.read(HISTORY_TABLE)
    with warehouse.begin() as transaction:
        refresh_history(
            transaction, star, arrived=star.rankings.filter(is_latest_round)
        )
    return diff_history(before, warehouse.read(HISTORY_TABLE))


def yearly_mean_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's mean cut-off per offering and year."""
    return yearly_means(read_input(spark, data_dir, "rankings"))


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year and round features for every quota, seat type and gender."""
    return series_features(read_input(spark, data_dir, "rankings"))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table whose features use only prior years, to avoid target leakage."""
    return leak_free.with_past_features(
        leak_free.round_cutoffs(inputs.read_star_schema(spark, data_dir))
    )
