"""Rank expressions shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from rankcast.schemas import PERIOD_COLUMNS, RANK_COLUMNS
from rankcast.settings import Cohort


def in_cohort(cohort: Cohort) -> Column:
    """Check whether a row's segment belongs to ``cohort``. Labels must match exactly."""
    return (
        (F.col("gender") == cohort.gender)
        & (F.col("seat_type") == cohort.seat_type)
        & F.col("quota").isin(*cohort.quotas)
    )


def round_rank(rank: Column | str) -> Column:
    """Round a rank to the nearest integer using half-even rounding."""
    return F.bround(rank).cast("long")


def percent_change(rank: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``rank``, or null if ``base`` is zero."""
    return F.try_divide((rank - base) * 100.0, base)


def percent_change_from_round1(rank: Column, round1_rank: Column) -> Column:
    """Return the percent change from round 1. Always 0 for round 1, regardless of its ranks."""
    return F.when(F.col("round") == 1, 0.0).otherwise(percent_change(rank, round1_rank))


def weighted_mean(
    last_year: Column, year_before: Column, last_year_weight: Column | float
) -> Column:
    """Return the weighted mean of two yearly values."""
    return last_year * last_year_weight + year_before * (1 - last_year_weight)


def weighted_moving_average(
    year_number: Column, last_year: Column, year_before: Column, last_year_weight: float
) -> Column:
    """Return the weighted moving average of the previous two years.

    The result is null in a series' first observed year and ``last_year`` in its second.
    """
    return F.when(year_number == 2, last_year).when(
        year_number > 2, weighted_mean(last_year, year_before, last_year_weight)
    )


def years_ago_window(keys: Sequence[str], years: int) -> WindowSpec:
    """Return a window over rows with the same keys exactly ``years`` calendar years earlier.

    The frame is empty if that year is missing.
    """
    return Window.partitionBy(*keys).orderBy("year").rangeBetween(-years, -years)


def last_non_null(column: str) -> Column:
    """Aggregate to the last non-null value, ordered by year, round and ranks (null ranks first)."""
    return F.max_by(
        column,
        F.when(F.col(column).isNotNull(), F.struct(*PERIOD_COLUMNS, *RANK_COLUMNS)),
    )
