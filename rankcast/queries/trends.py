"""Queries for the trend view and its request log."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import choices, trend_requests, trends
from rankcast.operators.history import get_history_offerings
from rankcast.plans.history import export_history
from rankcast.plans.trends import save_trend_view
from rankcast.queries import inputs
from rankcast.settings import Target
from rankcast.sources.scratch import materialize, new_scratch_path
from rankcast.sources.tables import write_and_read_back, read_input

APPLICANT_RANK = 20_000


def program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available programs with the branch numbers used to select them."""
    return trends.build_program_catalog(
        get_history_offerings(inputs.read_star_schema(spark, data_dir))
    )


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the trend view for branch number 1 at the NITs."""
    workspace = new_scratch_path(spark, "trend")
    export_history(inputs.read_star_schema(spark, data_dir), f"{workspace}/history")
    return save_trend_view(
        spark, f"{workspace}/history", workspace, "NIT", 1, APPLICANT_RANK
    )


def trend_series_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the trend line of every offering."""
    trend_lines = trends.build_trend_lines(
        inputs.history(spark, data_dir), APPLICANT_RANK
    )
    return write_and_read_back(trend_lines, new_scratch_path(spark, "trend-lines"))


def trend_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request, and enrich the valid ones with their program, years and rank band."""
    points = trends.get_view_points(inputs.history(spark, data_dir))
    return _build_request_summaries(spark, data_dir, points).drop(
        "college_type", "rank_number"
    )


def trend_request_nearest_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the five colleges whose final cut-off is closest to its rank."""
    return trend_requests.find_nearest_colleges(
        *_load_valid_requests_and_points(spark, data_dir)
    )


def trend_request_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, summarise the colleges its rank would have qualified for last season."""
    return trend_requests.summarize_reachable_colleges(
        *_load_valid_requests_and_points(spark, data_dir), Target.year - 1
    )


def applicant_choice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, list ambitious, likely and safe colleges with the admission probability."""
    requests, _ = _load_valid_requests_and_points(spark, data_dir)
    return choices.build_choice_lists(
        requests, inputs.load_final_cutoffs(spark, data_dir), Target.year - 1
    )


def _build_request_summaries(
    spark: SparkSession, data_dir: str, points: DataFrame
) -> DataFrame:
    requests = read_input(spark, data_dir, "trend_requests")
    return trend_requests.summarize_requests(
        requests, program_catalog(spark, data_dir), points
    )


def _load_valid_requests_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    points = materialize(trends.get_view_points(inputs.history(spark, data_dir)))
    return (
        trend_requests.get_valid_requests(
            _build_request_summaries(spark, data_dir, points)
        ),
        points,
    )
