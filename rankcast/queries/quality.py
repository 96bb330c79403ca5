"""Queries on the quality and completeness of loaded data."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import estimates, quality
from rankcast.queries import inputs
from rankcast.sources.tables import read_input


def cutoffs_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per round, the data quality issues that pass load validation but distort features."""
    return quality.count_quality_issues(read_input(spark, data_dir, "cutoffs"))


def history_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact and history row counts, attributing dropped rows to each filter rule."""
    return quality.reconcile_row_counts(inputs.read_star_schema(spark, data_dir))


def round_lookup_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a round lookup without a segment key is ambiguous or wrong."""
    return quality.measure_lookup_ambiguity(read_input(spark, data_dir, "rankings"))


def offering_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify new, discontinued and interrupted offerings, whose forecasts use sparse history."""
    return quality.summarize_lifecycles(read_input(spark, data_dir, "rankings"))


def cutoff_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each cut-off series, which are likely data entry or scraping errors."""
    return quality.find_outliers(read_input(spark, data_dir, "rankings"))


def approx_distinct_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct colleges and offerings by round, year and overall to spot partial loads."""
    return estimates.estimate_coverage(read_input(spark, data_dir, "rankings"))
