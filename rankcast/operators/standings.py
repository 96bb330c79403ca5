"""Reports that compare offerings: top movers, leaderboards, rollups and changes between rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.colleges import college_type
from rankcast.functions.joins import lookup_join
from rankcast.functions.ranks import percent_change, years_ago_window
from rankcast.operators.ordered import (
    exact_quantiles,
    running_aggregates,
    top_n_per_group,
)
from rankcast.schemas import OFFERING_NAME_COLUMNS, PERIOD_COLUMNS
from rankcast.sources.scratch import materialize


def top_movers(final_cutoffs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest year-over-year cut-off changes per year, college type and direction."""
    cutoff = F.col("final_cutoff")
    change = F.col("percent_change")
    changes = (
        final_cutoffs.withColumn(
            "previous_cutoff",
            F.max(cutoff).over(years_ago_window(OFFERING_NAME_COLUMNS, 1)),
        )
        .withColumn("percent_change", percent_change(cutoff, F.col("previous_cutoff")))
        .filter(change != 0)
        .withColumn("college_type", college_type())
        .withColumn("direction", F.when(change < 0, "tightened").otherwise("eased"))
    )
    keys = ["year", "college_type", "direction"]
    top_changes = top_n_per_group(
        changes, keys, [F.abs(change).desc(), *OFFERING_NAME_COLUMNS], n
    )
    return top_changes.select(
        *keys,
        "place",
        *OFFERING_NAME_COLUMNS,
        "previous_cutoff",
        "final_cutoff",
        change,
    )


def build_leaderboard(final_cutoffs: DataFrame) -> DataFrame:
    """Rank colleges within each program and year, and compute the places gained since last year.

    Popular programs are offered by almost every college, so places come from cumulative counts over
    distinct cut-offs instead of a ranking window, whose partitions would be skewed.
    """
    final_cutoffs = materialize(final_cutoffs)
    keys = ["academic_program_name", "year"]
    tie_counts = final_cutoffs.groupBy(*keys, "final_cutoff").agg(
        F.count("*").alias("tied")
    )
    cumulative_counts = running_aggregates(
        tie_counts.withColumn("through", F.col("tied")),
        keys,
        "final_cutoff",
        {"through": F.sum},
    )
    college_counts = tie_counts.groupBy(*keys).agg(F.sum("tied").alias("college_count"))
    cutoff_counts = lookup_join(cumulative_counts, college_counts, keys)
    return (
        final_cutoffs.join(cutoff_counts, [*keys, "final_cutoff"], "left")
        .withColumn("place", F.col("through") - F.col("tied") + 1)
        .select(
            *OFFERING_NAME_COLUMNS, "year", "final_cutoff", "place", "college_count"
        )
        .withColumn(
            "previous_place",
            F.max("place").over(years_ago_window(OFFERING_NAME_COLUMNS, 1)),
        )
        .withColumn("places_gained", F.col("previous_place") - F.col("place"))
    )


def rollup_by_type(final_cutoffs: DataFrame) -> DataFrame:
    """Compute exact final cut-off statistics per year, college type and program, with subtotals."""
    keys = ["level", "year", "college_type", "academic_program_name"]
    level = F.col("level")
    exploded = final_cutoffs.withColumn(
        "level", F.explode(F.lit(["program", "type", "year"]))
    )
    rollup_rows = exploded.withColumns(
        {
            "college_type": F.when(level != "year", college_type()),
            "academic_program_name": F.when(
                level == "program", F.col("academic_program_name")
            ),
        }
    )
    quantiles = {"min_cutoff": 0.0, "median_cutoff": 0.5, "max_cutoff": 1.0}
    sums = {"total": F.col("final_cutoff")}
    return exact_quantiles(rollup_rows, keys, "final_cutoff", quantiles, sums).select(
        *keys,
        F.col("row_count").alias("offering_count"),
        "min_cutoff",
        "median_cutoff",
        (F.col("total") / F.col("row_count")).alias("mean_cutoff"),
        "max_cutoff",
    )


def relaxation_profile(history: DataFrame) -> DataFrame:
    """Summarize cut-off changes since round 1, per college type, year and subsequent round."""
    rank_diff = F.col("round_relative_rank_diff")
    directions = {
        "eased": rank_diff > 0,
        "held": rank_diff == 0,
        "tightened": rank_diff < 0,
    }
    keys = ["college_type", *PERIOD_COLUMNS]
    quantiles = {"median_percent": 0.5, "p90_percent": 0.9}
    return exact_quantiles(
        history.filter(F.col("round") > 1).withColumn("college_type", college_type()),
        keys,
        "closing_rank_percent_change_from_round1",
        quantiles,
        {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in directions.items()
        },
    ).select(*keys, "row_count", *quantiles, *directions)
