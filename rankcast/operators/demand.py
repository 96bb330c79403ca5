"""Hourly aggregates of trend requests that can be merged incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.colleges import COLLEGE_TYPES

DEMAND_KEY = ("hour_start", "college_type")
RANK_TOTALS = ("rank_sum", "rank_count")

_SECONDS_PER_HOUR = 3600


def hourly_demand(requests: DataFrame) -> DataFrame:
    """Return request counts and the mean positive rank per UTC hour and college type."""
    epoch_seconds = F.unix_seconds("requested_at")
    college_type = F.col("college_type")
    rank = F.col("rank_number")
    request_metrics = requests.select(
        F.timestamp_seconds(
            epoch_seconds - F.pmod(epoch_seconds, _SECONDS_PER_HOUR)
        ).alias("hour_start"),
        F.when(college_type.isin(*COLLEGE_TYPES), college_type)
        .otherwise("OTHER")
        .alias("college_type"),
        F.lit(1).alias("request_count"),
        F.col("list_branches").cast("int").alias("list_count"),
        F.when(rank > 0, rank).otherwise(0).alias("rank_sum"),
        F.when(rank > 0, 1).otherwise(0).alias("rank_count"),
    )
    return merge_demand(request_metrics)


def merge_demand(partial_aggregates: DataFrame) -> DataFrame:
    """Merge ``hourly_demand`` results computed over disjoint sets of requests."""
    totals = [
        F.sum(name).alias(name)
        for name in ("request_count", "list_count", *RANK_TOTALS)
    ]
    merged = partial_aggregates.groupBy(*DEMAND_KEY).agg(*totals)
    return merged.withColumn("mean_rank", F.try_divide(*RANK_TOTALS))
