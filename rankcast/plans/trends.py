"""Job that builds and saves a single trend view."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.functions.colleges import COLLEGE_TYPES
from rankcast.operators.trends import build_program_catalog, build_trend_view
from rankcast.plans.history import read_history
from rankcast.schemas import HISTORY_KEY
from rankcast.sources.scratch import stage_as_parquet
from rankcast.sources.tables import write_and_read_back

logger = logging.getLogger(__name__)


def save_trend_view(
    spark: SparkSession,
    history_location: str,
    folder: str,
    college_type: str | None,
    branch_number: int | None,
    rank: int | None,
) -> DataFrame:
    """Write a trend view's data points to ``<folder>/<type>_branch<number>`` and return them."""
    if not (college_type and branch_number and rank):
        raise ValueError("a college type, a branch number and a rank are required")
    if college_type not in COLLEGE_TYPES:
        raise ValueError(
            f"the college type must be one of {COLLEGE_TYPES}, not {college_type!r}"
        )

    history = read_history(spark, history_location).select(
        *HISTORY_KEY, "is_final_round"
    )
    history = stage_as_parquet(history, "history")
    program = (
        build_program_catalog(history)
        .filter(F.col("branch_number") == branch_number)
        .first()
    )
    if program is None:
        raise ValueError(f"no program has the branch number {branch_number}")

    view = build_trend_view(history, college_type, program.academic_program_name, rank)
    points = write_and_read_back(
        view, f"{folder}/{college_type.lower()}_branch{branch_number}"
    )
    if points.isEmpty():
        logger.warning(
            "no %s has final cut-offs in %s",
            college_type,
            program.academic_program_name,
        )
    return points
