"""Shortlists of ambitious, likely and safe colleges for applicants.

A cut-off *change* (``moves`` in column names) is the year-over-year ratio of an offering's final
cut-off. The admission *chance* of a rank at a college is the fraction of all historical changes
under which that rank would be admitted. Requests, colleges and changes are matched using bucketed
running aggregates over sorted values, which avoids a cross join.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.colleges import get_college_types
from rankcast.functions.joins import lookup_join
from rankcast.operators.ordered import with_row_numbers, running_aggregates
from rankcast.operators.trends import VIEW_KEY
from rankcast.schemas import OFFERING_NAME_COLUMNS
from rankcast.sources.scratch import materialize

# Minimum admission chance for each band, in percent, in descending order.
CHANCE_BANDS = {"safe": 90, "likely": 50, "ambitious": 10}

# Change ratios cluster around 1. Scaling by a power of two spreads them across the buckets of
# the running aggregation without introducing rounding error.
_FACTOR_SCALE = 2.0**20


def build_choice_lists(
    requests: DataFrame, final_cutoffs: DataFrame, year: int, count: int = 5
) -> DataFrame:
    """Return the ``count`` most selective colleges per valid request and band, as of ``year``.

    The chance never decreases as the cut-off increases. Each band is therefore a contiguous range
    of colleges sorted by cut-off, and only the start of that range must be found for each rank.
    """
    final_cutoffs = materialize(final_cutoffs.filter(F.col("year") <= year))
    changes = materialize(_compute_cutoff_changes(final_cutoffs))
    change_count = changes.count()
    cutoffs_by_type = final_cutoffs.filter(F.col("year") == year).withColumn(
        VIEW_KEY[0], F.explode(get_college_types())
    )
    colleges = materialize(
        with_row_numbers(
            cutoffs_by_type, [*VIEW_KEY, "final_cutoff", "college_name"], "number"
        )
    )

    query_key = [*VIEW_KEY, "rank_number"]
    queries = requests.filter(F.col("rank_number") > 0).select(*query_key).distinct()
    queries = queries.select(
        *query_key, F.inline(_min_cutoffs_by_band(changes, change_count))
    )
    band_starts = _with_aggregates_at_or_above(
        queries, "least_cutoff", colleges, "final_cutoff", VIEW_KEY, {"number": F.min}
    )
    positions = band_starts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )
    positions = positions.withColumn("number", F.col("number") + F.col("place") - 1)
    required_factor = _FACTOR_SCALE * F.col("rank_number") / F.col("final_cutoff")
    candidates = lookup_join(positions, colleges, [*VIEW_KEY, "number"]).withColumn(
        "needed", required_factor
    )

    with_counts = _with_aggregates_at_or_above(
        materialize(candidates), "needed", changes, "factor", [], {"moves": F.sum}
    )
    band_cases = [
        F.when(100 * F.col("moves") >= min_chance * change_count, band)
        for band, min_chance in CHANCE_BANDS.items()
    ]
    shortlist = with_counts.filter(F.coalesce(*band_cases) == F.col("band"))
    chance = F.try_divide("moves", F.lit(change_count)).alias("chance")
    return lookup_join(requests, shortlist, query_key).select(
        "request_id", "band", "place", "college_name", "final_cutoff", chance
    )


def _compute_cutoff_changes(final_cutoffs: DataFrame) -> DataFrame:
    previous_year = final_cutoffs.select(
        *OFFERING_NAME_COLUMNS, F.col("year") + 1, "final_cutoff"
    )
    pairs = final_cutoffs.join(
        previous_year.toDF(*OFFERING_NAME_COLUMNS, "year", "earlier"),
        [*OFFERING_NAME_COLUMNS, "year"],
    )
    return pairs.select(
        (_FACTOR_SCALE * F.col("final_cutoff") / F.col("earlier")).alias("factor"),
        "earlier",
        F.col("final_cutoff").alias("later"),
        F.lit(1).cast("long").alias("moves"),
    )


def _min_cutoffs_by_band(changes: DataFrame, change_count: int) -> Column:
    """Return an array of the minimum cut-off at which ``rank_number`` reaches each ``band``."""
    cumulative_counts = _with_aggregates_at_or_above(
        changes.drop("moves"), "factor", changes, "factor", [], {"moves": F.sum}
    )
    change = F.struct("factor", "earlier", "later")
    thresholds = [
        F.max(F.when(100 * F.col("moves") >= x * change_count, change))
        for x in CHANCE_BANDS.values()
    ]
    bounds = []
    for band, threshold in zip(
        CHANCE_BANDS, cumulative_counts.agg(*thresholds).first(), strict=True
    ):
        min_cutoff = (
            F.col("rank_number") * threshold.earlier / threshold.later
            if threshold
            else F.lit(0.0)
        )
        bounds.append(
            F.struct(F.lit(band).alias("band"), min_cutoff.alias("least_cutoff"))
        )
    return F.array(*bounds)


def _with_aggregates_at_or_above(
    queries: DataFrame,
    bound_column: str,
    points: DataFrame,
    value_column: str,
    group_keys: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add to each query the aggregates of its group's points where value >= the query's bound."""
    join_keys = [*group_keys, "position"]
    queries = queries.withColumn("position", -F.col(bound_column))
    position_aggregates = (
        points.withColumn("position", -F.col(value_column))
        .select(*join_keys, *aggregates)
        .unionByName(queries.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
    )
    cumulative = running_aggregates(
        position_aggregates, group_keys, "position", aggregates
    )
    return lookup_join(queries, cumulative, join_keys).drop("position")
