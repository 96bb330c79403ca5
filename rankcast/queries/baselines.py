"""Queries for baseline forecasts, which need no trained model."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import baselines
from rankcast.operators.yearly import yearly_means
from rankcast.queries import inputs
from rankcast.sources.csv_files import read_csv, write_csv
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import read_input


def baseline_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the previous-year and moving-average baselines that a model must outperform."""
    return baselines.backtest(inputs.history(spark, data_dir))


def baseline_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ranked weighted-moving-average forecast to CSV and read it back."""
    report = baselines.moving_average_forecast(inputs.history(spark, data_dir))
    location = new_scratch_path(spark, "baseline-report")
    write_csv(report, location, ["position"])
    return read_csv(spark, location, report.schema)


def moving_average_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search for the best previous-year weight per college type."""
    means = yearly_means(read_input(spark, data_dir, "rankings"))
    return baselines.grid_search_weights(means, read_input(spark, data_dir, "colleges"))


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each offering's final cut-offs and extrapolate to next year."""
    return baselines.fit_linear_trends(inputs.load_final_cutoffs(spark, data_dir))
