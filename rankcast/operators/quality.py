"""Reports on data quality issues in loaded data and their impact on the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup_join
from rankcast.functions.ranks import in_cohort
from rankcast.operators.history import is_excluded
from rankcast.operators.ordered import exact_quantiles
from rankcast.operators.star import StarSchema, select_college_names, with_known_program
from rankcast.schemas import (
    LABEL_COLUMNS,
    OFFERING_ID_COLUMNS,
    PERIOD_COLUMNS,
    RANK_COLUMNS,
    SERIES_KEY,
)
from rankcast.settings import Cohort, HistoryRules
from rankcast.sources.scratch import materialize


def count_quality_issues(cutoffs: DataFrame) -> DataFrame:
    """Count the rows of the flat table with each type of quality issue, per year and round."""
    opening = F.col("opening_rank")
    closing = F.col("closing_rank")
    conditions = {
        "row_count": F.lit(True),
        "null_ranks": opening.isNull() | closing.isNull(),
        "sentinel_ranks": (opening == -1) | (closing == -1),
        "zero_ranks": (opening == 0) | (closing == 0),
        "inverted_ranks": (closing > 0) & (closing < opening),
        "blank_labels": F.least(*LABEL_COLUMNS) == "",
    }
    counts_per_cutoff = cutoffs.groupBy(*PERIOD_COLUMNS, *LABEL_COLUMNS).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return counts_per_cutoff.groupBy(*PERIOD_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in conditions],
        (F.sum("row_count") - F.count("*")).alias("surplus_rows"),
        F.count_distinct("institute").alias("institutes"),
    )


def reconcile_row_counts(
    star: StarSchema, rules: HistoryRules = HistoryRules()
) -> DataFrame:
    """Count, per year, the fact rows that reach the history and those dropped by each rule."""
    colleges = select_college_names(star.colleges).withColumn(
        "excluded", is_excluded(rules)
    )
    drop_reason = (
        F.when(~in_cohort(rules.cohort), "other_segment")
        .when(F.col("excluded").isNull(), "unknown_college")
        .when(F.col("excluded"), "excluded_college")
    )
    kept_status = F.when(F.col("known_program_id").isNull(), "kept_unnamed").otherwise(
        "kept"
    )
    # Dropped rows get a null dedup key, so partial aggregation collapses them before the shuffle.
    dedup_key = F.when(
        drop_reason.isNull(),
        F.struct("college_id", "known_program_id", "round", *RANK_COLUMNS),
    )
    group_counts = (
        with_known_program(star.rankings, star.programs)
        .join(colleges, "college_id", "left")
        .groupBy(
            "year",
            F.coalesce(drop_reason, kept_status).alias("fate"),
            dedup_key.alias("identity"),
        )
        .count()
    )
    duplicate_count = F.when(
        F.col("identity").isNotNull(), F.col("count") - 1
    ).otherwise(0)
    outcome_counts = F.create_map(
        "fate", F.col("count") - duplicate_count, F.lit("merged"), duplicate_count
    )
    return (
        group_counts.select("year", F.explode(outcome_counts).alias("outcome", "rows"))
        .filter(F.col("rows") > 0)
        .groupBy("year", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def measure_lookup_ambiguity(
    rankings: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Count, per year and round, how often an offering's first loaded row doesn't match the cohort's."""
    is_in_cohort = in_cohort(cohort)
    cohort_cutoff = F.max(F.when(is_in_cohort, F.col("closing_rank")))
    checks = {
        "multi_row": F.count("*") > 1,
        "first_outside_cohort": ~F.min_by(is_in_cohort, "id"),
        "value_differs": ~F.min_by("closing_rank", "id").eqNullSafe(cohort_cutoff),
    }
    return (
        rankings.groupBy(*OFFERING_ID_COLUMNS, *PERIOD_COLUMNS)
        .agg(
            F.bool_or(is_in_cohort).alias("has_cohort"),
            *[check.alias(name) for name, check in checks.items()],
        )
        .filter("has_cohort")
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("group_count"),
            *[F.count_if(name).alias(name) for name in checks],
        )
    )


def summarize_lifecycles(rankings: DataFrame) -> DataFrame:
    """Summarize each offering's active years, missing rounds and lifecycle status."""
    rounds_per_year = materialize(
        rankings.groupBy("year").agg(F.count_distinct("round").alias("held"))
    )
    year_count, latest_year = rounds_per_year.agg(F.count("*"), F.max("year")).first()

    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    run_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*OFFERING_ID_COLUMNS).orderBy("year")
    )
    runs = (
        rankings.groupBy(*OFFERING_ID_COLUMNS, "year")
        .agg(F.size(F.collect_set("round")).alias("rounds"))
        .join(
            broadcast_if_small(rounds_per_year, year_count * ROW_OVERHEAD_BYTES), "year"
        )
        .withColumn("run", run_id)
        .groupBy(*OFFERING_ID_COLUMNS, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("years"),
            F.sum(F.col("held") - F.col("rounds")).alias("missed"),
        )
    )
    first_year = F.min("first_year")
    last_year = F.max("last_year")
    status = (
        F.when(last_year < latest_year, "ended")
        .when(first_year == latest_year, "new")
        .when(F.count("*") > 1, "interrupted")
        .otherwise("continuing")
    )
    return runs.groupBy(*OFFERING_ID_COLUMNS).agg(
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        F.sum("years").cast("int").alias("year_count"),
        F.max("years").cast("int").alias("longest_run"),
        F.sum("missed").cast("int").alias("missing_rounds"),
        status.alias("status"),
    )


def find_outliers(
    rankings: DataFrame, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """Return the positive cut-offs more than ``factor`` times above or below their series median.

    The median lies between the min and max, so only series whose max/min ratio exceeds ``factor``
    can contain an outlier. Medians are computed only for those few series.
    """
    cutoff = F.col("closing_rank")
    median = F.col("series_median")
    positive_cutoffs = rankings.filter(cutoff > 0).drop("opening_rank")
    has_wide_range = (F.count("*") >= min_rows) & (
        F.max(cutoff) > F.min(cutoff) * factor
    )
    wide_series = (
        positive_cutoffs.groupBy(*SERIES_KEY)
        .agg(has_wide_range.alias("is_wide"))
        .filter("is_wide")
    )
    candidates = materialize(
        lookup_join(positive_cutoffs, wide_series, SERIES_KEY, "left_semi")
    )
    medians = exact_quantiles(
        candidates, SERIES_KEY, "closing_rank", {"series_median": 0.5}
    )
    side = F.when(cutoff > median * factor, "high").when(
        cutoff * factor < median, "low"
    )
    series_rows = F.col("row_count").alias("series_rows")
    return (
        lookup_join(candidates, medians, SERIES_KEY)
        .filter(side.isNotNull())
        .select("id", *PERIOD_COLUMNS, cutoff, median, series_rows, side.alias("side"))
    )
