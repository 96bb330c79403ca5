"""Build the history table: cohort cut-offs with year-over-year and round-over-round features.

Facts are first aggregated to one row per offering and year. Window functions run only on these
summaries, so window size is bounded by the number of years, however many facts an offering has.
The summaries are then joined back to the facts in a single equi-join, whose partitions Spark can
split when an offering is skewed.
"""

from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.colleges import contains_phrase
from rankcast.functions.joins import (
    ROW_OVERHEAD_BYTES,
    lookup_join,
    get_broadcast_threshold,
)
from rankcast.functions.ranks import (
    in_cohort,
    percent_change_from_round1,
    weighted_moving_average,
    years_ago_window,
)
from rankcast.operators.star import (
    StarSchema,
    select_college_names,
    select_program_names,
    with_known_program,
)
from rankcast.schemas import (
    HISTORY,
    HISTORY_FEATURES,
    HISTORY_KEY,
    OFFERING_NAME_COLUMNS,
    OFFERING_ID_COLUMNS,
    PERIOD_COLUMNS,
    RANK_COLUMNS,
)
from rankcast.settings import Cohort, HistoryRules

_CHANGE_TOLERANCE = 1e-9


class RoundLookup(Enum):
    """Strategy for choosing a round's reference cut-off in round-over-round comparisons."""

    COHORT = "cohort"
    """Use the highest cut-off among the cohort's rows."""

    FIRST_ROW = "first_row"
    """Use the cut-off of the first row loaded, regardless of segment."""


def build_history(
    star: StarSchema,
    rules: HistoryRules = HistoryRules(),
    lookup: RoundLookup = RoundLookup.COHORT,
) -> DataFrame:
    """Return the cohort's rows, deduplicated by names, year, round and ranks, with eight features.

    - ``prev_year_closing_rank``: the highest cut-off of the previous calendar year.
    - ``delta_closing_rank_1yr``: the cut-off minus ``prev_year_closing_rank``.
    - ``delta_closing_rank_2yr_avg``: the cut-off minus the mean of the previous two years' highest
      cut-offs, treating a missing year as 0.
    - ``is_final_round``: 1 in the offering's last round of the year, across all segments.
    - ``round_relative_rank_diff``: the cut-off minus the previous round's cut-off.
    - ``closing_rank_percent_change_from_round1``: the percent change since the year's first round.
    - ``mean_closing_rank_last_2yrs``: the average of this year's and last year's mean cut-offs.
    - ``weighted_moving_avg``: the weighted average of the previous two years' mean cut-offs.

    Unknown and excluded colleges are dropped. Unknown programs are kept with a null name.
    """
    star = star._replace(rankings=_drop_excluded_colleges(star, rules))
    return build_history_from_summaries(
        star, summarize_years(star.rankings, rules.cohort, lookup), rules
    )


def summarize_years(
    rankings: DataFrame, cohort: Cohort, lookup: RoundLookup = RoundLookup.COHORT
) -> DataFrame:
    """Aggregate the feature inputs for each offering and year that has cohort rows."""
    cohort_cutoff = F.when(in_cohort(cohort), F.col("closing_rank"))
    round_cutoff = (
        F.max(cohort_cutoff)
        if lookup is RoundLookup.COHORT
        else F.min_by("closing_rank", "id")
    )
    round_summaries = rankings.groupBy(*OFFERING_ID_COLUMNS, *PERIOD_COLUMNS).agg(
        F.bool_or(in_cohort(cohort)).alias("has_cohort"),
        F.max(cohort_cutoff).alias("highest"),
        F.sum(cohort_cutoff).alias("total"),
        F.count(cohort_cutoff).alias("counted"),
        round_cutoff.alias("cutoff"),
    )
    # Repartition by college so this aggregation, the lag windows and the name join share a shuffle.
    return (
        round_summaries.repartition("college_id")
        .groupBy(*OFFERING_ID_COLUMNS, "year")
        .agg(
            F.bool_or("has_cohort").alias("has_cohort"),
            F.max("round").alias("final_round"),
            F.max("highest").alias("highest"),
            F.try_divide(F.sum("total"), F.sum("counted")).alias("mean"),
            F.map_from_entries(F.collect_list(F.struct("round", "cutoff"))).alias(
                "round_cutoffs"
            ),
        )
        .filter("has_cohort")
        .drop("has_cohort")
    )


def build_history_from_summaries(
    star: StarSchema,
    summaries: DataFrame,
    rules: HistoryRules,
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Build history rows from ``star`` and precomputed yearly summaries.

    ``star`` only needs the facts for the target years. ``summaries`` is the output of
    ``summarize_years`` for those and all prior years. If given, ``filter_keys`` restricts the
    result to its (college name, program name, year) keys.
    """
    yearly_features = with_offering_names(
        _with_lag_features(summaries, rules), star, rules, "left"
    )
    if filter_keys is not None:
        yearly_features = lookup_join(
            yearly_features, filter_keys, [*OFFERING_NAME_COLUMNS, "year"], "left_semi"
        )
    cutoff = F.col("closing_rank")

    def get_round_cutoff(round_number: Column) -> Column:
        return F.try_element_at("round_cutoffs", round_number)

    features = {
        "delta_closing_rank_1yr": cutoff - F.col("prev_year_closing_rank"),
        "delta_closing_rank_2yr_avg": cutoff - F.col("two_year_highest"),
        "is_final_round": (F.col("round") == F.col("final_round")).cast("int"),
        "round_relative_rank_diff": cutoff - get_round_cutoff(F.col("round") - 1),
        "closing_rank_percent_change_from_round1": percent_change_from_round1(
            cutoff, get_round_cutoff(F.lit(1))
        ),
    }
    joined = lookup_join(
        _distinct_cohort_rows(star, rules.cohort),
        yearly_features,
        [*OFFERING_ID_COLUMNS, "year"],
    )
    return joined.withColumns(features).select(*HISTORY.names)


def is_excluded(rules: HistoryRules) -> Column:
    """Return a predicate that is true if ``college_name`` matches the exclusion rule."""
    if rules.excluded_name is None:
        return F.lit(False)
    return contains_phrase("college_name", rules.excluded_name)


def with_offering_names(
    df: DataFrame,
    star: StarSchema,
    rules: HistoryRules,
    program_join_type: str = "inner",
) -> DataFrame:
    """Join college and program names by id, dropping unknown and excluded colleges.

    With ``program_join_type="left"``, unknown programs are kept with a null name.
    """
    colleges = select_college_names(star.colleges).filter(~is_excluded(rules))
    with_colleges = df.join(colleges, "college_id")
    return with_colleges.join(
        select_program_names(star.programs),
        "academic_program_name_id",
        program_join_type,
    )


def get_history_offerings(
    star: StarSchema, rules: HistoryRules = HistoryRules()
) -> DataFrame:
    """Return the named offerings that have history rows, without building the history."""
    offerings = (
        star.rankings.filter(in_cohort(rules.cohort))
        .select(*OFFERING_ID_COLUMNS)
        .distinct()
    )
    return with_offering_names(offerings, star, rules).select(*OFFERING_NAME_COLUMNS)


def final_cutoffs(star: StarSchema, rules: HistoryRules = HistoryRules()) -> DataFrame:
    """Return the cohort's highest positive final-round cut-off per named offering and year.

    This takes a single aggregation over the facts and does not build the history.
    """
    cohort_cutoff = F.when(in_cohort(rules.cohort), F.col("closing_rank")).alias(
        "cutoff"
    )
    final_cutoffs = (
        star.rankings.groupBy(*OFFERING_ID_COLUMNS, "year")
        .agg(F.max(F.struct("round", cohort_cutoff))["cutoff"].alias("final_cutoff"))
        .filter(F.col("final_cutoff") > 0)
    )
    return with_offering_names(final_cutoffs, star, rules).select(
        *OFFERING_NAME_COLUMNS, "year", "final_cutoff"
    )


def diff_history(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change`` column of 'inserted', 'updated' or 'unchanged'."""
    stored = before.select(*HISTORY_KEY, F.struct(*HISTORY_FEATURES).alias("stored"))

    def has_changed(feature: str) -> Column:
        new = F.col(feature)
        old = F.col("stored")[feature]
        exceeds_tolerance = (
            F.abs(new - old) > F.greatest(F.abs(new), F.abs(old)) * _CHANGE_TOLERANCE
        )
        return F.coalesce(exceeds_tolerance, new.isNull() != old.isNull())

    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(reduce(or_, map(has_changed, HISTORY_FEATURES)), "updated")
        .otherwise("unchanged")
    )
    joined = lookup_join(after, stored, HISTORY_KEY, "left")
    return joined.select(*HISTORY.names, change_type.alias("change"))


def _drop_excluded_colleges(star: StarSchema, rules: HistoryRules) -> DataFrame:
    """Drop excluded colleges' facts at scan time if their ids fit in a broadcast anti join.

    Otherwise the later name join drops them, which is cheaper than an extra shuffle of all facts.
    """
    excluded_ids = (
        select_college_names(star.colleges)
        .filter(is_excluded(rules))
        .select("college_id")
    )
    if excluded_ids.count() * ROW_OVERHEAD_BYTES > get_broadcast_threshold(
        excluded_ids.sparkSession
    ):
        return star.rankings
    return star.rankings.join(F.broadcast(excluded_ids), "college_id", "left_anti")


def _with_lag_features(summaries: DataFrame, rules: HistoryRules) -> DataFrame:
    def lag_by_years(column: str, years: int) -> Column:
        return F.max(column).over(years_ago_window(OFFERING_ID_COLUMNS, years))

    lagged = summaries.withColumns(
        {
            "year_number": F.row_number().over(
                Window.partitionBy(*OFFERING_ID_COLUMNS).orderBy("year")
            ),
            "highest_1": lag_by_years("highest", 1),
            "highest_2": lag_by_years("highest", 2),
            "mean_1": lag_by_years("mean", 1),
            "mean_2": lag_by_years("mean", 2),
        }
    )
    mean = F.col("mean")
    mean_1 = F.col("mean_1")
    mean_2 = F.col("mean_2")
    return lagged.select(
        *OFFERING_ID_COLUMNS,
        "year",
        "final_round",
        "round_cutoffs",
        F.col("highest_1").alias("prev_year_closing_rank"),
        ((F.zeroifnull("highest_1") + F.zeroifnull("highest_2")) / 2).alias(
            "two_year_highest"
        ),
        F.coalesce((mean + mean_1) / 2, mean, mean_1).alias(
            "mean_closing_rank_last_2yrs"
        ),
        weighted_moving_average(
            F.col("year_number"), mean_1, mean_2, rules.last_year_weight
        ).alias("weighted_moving_avg"),
    )


def _distinct_cohort_rows(star: StarSchema, cohort: Cohort) -> DataFrame:
    """Deduplicate cohort rows by offering, period and ranks, grouping on ids to keep rows narrow.

    All unknown programs of a college share a null name. When their rows are duplicates, the lowest
    program id is kept and supplies the features.
    """
    return (
        with_known_program(star.rankings.filter(in_cohort(cohort)), star.programs)
        .groupBy("college_id", "known_program_id", *PERIOD_COLUMNS, *RANK_COLUMNS)
        .agg(F.min("academic_program_name_id").alias("academic_program_name_id"))
    )
