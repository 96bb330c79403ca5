"""Archive-wide statistics computed from mergeable sketches to minimize shuffling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from rankcast.schemas import OFFERING_NAME_COLUMNS, OFFERING_ID_COLUMNS, PERIOD_COLUMNS
from rankcast.sources.scratch import materialize

# Limits a quantile's rank error to 0.1 percent of the rows in its group.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
_PERCENTILE_STEPS = 200


def cutoff_quantiles(rankings: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of positive cut-offs per program, seat type and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "closing_rank", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        rankings.filter(F.col("closing_rank") > 0)
        .groupBy("academic_program_name_id", "seat_type", "year")
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def estimate_coverage(rankings: DataFrame) -> DataFrame:
    """Estimate distinct college and offering counts per round, per year and overall.

    HyperLogLog sketches are built once per round, then merged for the coarser rollup levels.
    """
    distinct_columns = {
        "college_count": F.col("college_id"),
        "offering_count": F.xxhash64(*OFFERING_ID_COLUMNS),
    }
    round_sketches = rankings.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(value, _LOG2_REGISTERS).alias(name)
            for name, value in distinct_columns.items()
        ],
    )
    level = F.lit(["round", "year", "all"])[F.grouping("year") + F.grouping("round")]
    return (
        round_sketches.rollup(*PERIOD_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            *[
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
        .select("level", *PERIOD_COLUMNS, "row_count", *distinct_columns)
    )


def cutoff_percentiles(final_cutoffs: DataFrame) -> DataFrame:
    """Estimate each final cut-off's percentile: the percent of its year's cut-offs at or below it.

    Percentiles are looked up in an array of quantiles spaced half a percent apart. The arrays take
    1.6 kB per year and are broadcast, which avoids sorting the cut-offs.
    """
    final_cutoffs = materialize(final_cutoffs)
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = F.percentile_approx(
        "final_cutoff", probabilities, _QUANTILE_ACCURACY
    ).alias("ladder")
    yearly_quantiles = materialize(final_cutoffs.groupBy("year").agg(quantiles))
    estimated_bytes = yearly_quantiles.count() * (
        ROW_OVERHEAD_BYTES + 8 * _PERCENTILE_STEPS
    )
    bucket_index = F.size(
        F.filter("ladder", lambda quantile: quantile <= F.col("final_cutoff"))
    )
    return final_cutoffs.join(
        broadcast_if_small(yearly_quantiles, estimated_bytes), "year"
    ).select(
        *OFFERING_NAME_COLUMNS,
        "year",
        "final_cutoff",
        (bucket_index * 100.0 / _PERCENTILE_STEPS).alias("percentile"),
    )


def top_requested_offerings(requests: DataFrame, count: int = 50) -> DataFrame:
    """Return the offerings with the most forecast requests, using the names as entered.

    Counts are exact: redelivered requests must be deduplicated by request id anyway, so a sketch
    would save nothing.
    """
    sort_order = [F.desc("request_count"), *OFFERING_NAME_COLUMNS]
    top_offerings = (
        requests.dropna(subset=list(OFFERING_NAME_COLUMNS))
        .groupBy(*OFFERING_NAME_COLUMNS)
        .agg(F.count_distinct("request_id").alias("request_count"))
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_offerings.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of a HyperLogLog sketch independently of row order.

    The estimate of an unmerged sketch depends on insertion order, so union it with itself first.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
