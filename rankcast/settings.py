"""Configurable business rules for the jobs, with their default values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Cohort:
    """The segments whose cut-offs are analysed. Defaults to seats open to all applicants."""

    gender: str = "Gender-Neutral"
    seat_type: str = "OPEN"
    quotas: tuple[str, ...] = ("AI", "OS")


@dataclass(frozen=True)
class HistoryRules:
    """Row filters and moving-average weight used to build the history.

    Colleges whose name contains ``excluded_name`` are filtered out because they use a different
    entrance exam, so their ranks aren't comparable. ``None`` disables this filter.
    """

    cohort: Cohort = Cohort()
    excluded_name: str | None = "Indian Institute of Technology"
    last_year_weight: float = 0.6


@dataclass(frozen=True)
class Split:
    """Time-based train/test split: the training years and a later holdout year."""

    train_years: tuple[int, ...] = (2020, 2021, 2022, 2023)
    test_year: int = 2024


@dataclass(frozen=True)
class Target:
    """The year and counselling round to forecast."""

    year: int = 2025
    round: int = 6


# Final round of the most recent completed season.
LAST_SEASON = Target(2024, 5)
