"""Queries that compare offerings, segments and years."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import estimates, standings
from rankcast.operators.segments import gaps_to_cohort
from rankcast.queries import inputs
from rankcast.sources.tables import read_input


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offerings with the largest year-over-year rise or fall in final cut-off."""
    return standings.top_movers(inputs.load_final_cutoffs(spark, data_dir))


def program_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all colleges by selectivity within each program and year."""
    return standings.build_leaderboard(inputs.load_final_cutoffs(spark, data_dir))


def college_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up final cut-offs by year, college type and program, with subtotals."""
    return standings.rollup_by_type(inputs.load_final_cutoffs(spark, data_dir))


def round_relaxation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much cut-offs relax after round 1, to help applicants decide whether to wait."""
    return standings.relaxation_profile(inputs.history(spark, data_dir))


def segment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home-state, women-only and reserved cut-offs with the open-seat cut-off."""
    return gaps_to_cohort(read_input(spark, data_dir, "rankings"))


def approx_cutoff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cut-off quantiles per program, seat type and year."""
    return estimates.cutoff_quantiles(read_input(spark, data_dir, "rankings"))


def approx_cutoff_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offering's selectivity percentile, on a scale comparable across years."""
    return estimates.cutoff_percentiles(inputs.load_final_cutoffs(spark, data_dir))


def approx_popular_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 offerings by number of forecast requests."""
    return estimates.top_requested_offerings(
        read_input(spark, data_dir, "forecast_requests")
    )
