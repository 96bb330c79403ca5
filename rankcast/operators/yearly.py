"""Aggregate a cohort's cut-offs by offering and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.ranks import in_cohort
from rankcast.operators.star import select_college_names
from rankcast.operators.versions import get_latest_by_id
from rankcast.schemas import OFFERING_ID_COLUMNS, RANKING_KEY
from rankcast.settings import Cohort


def yearly_means(rankings: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Compute yearly mean cut-offs without deduplicating, and rank the years in both directions."""
    offering_window = Window.partitionBy(*OFFERING_ID_COLUMNS)
    return (
        rankings.filter(in_cohort(cohort))
        .groupBy(*OFFERING_ID_COLUMNS, "year")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("closing_rank").alias("avg_closing_rank"),
        )
        .withColumn("year_rank", F.row_number().over(offering_window.orderBy("year")))
        .withColumn(
            "recency_rank", F.row_number().over(offering_window.orderBy(F.desc("year")))
        )
    )


def corrected_yearly_means(
    rankings: DataFrame, colleges: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute yearly aggregates over the latest version of each ranking, and add the college name."""
    aggregates = {
        "value_count": F.count("closing_rank"),
        "avg_closing_rank": F.avg("closing_rank"),
        "max_closing_rank": F.max("closing_rank"),
        "last_round": F.max("round"),
    }
    return (
        get_latest_by_id(rankings.filter(in_cohort(cohort)), RANKING_KEY)
        .groupBy(*OFFERING_ID_COLUMNS, "year")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .join(select_college_names(colleges), "college_id", "left")
        .select(*OFFERING_ID_COLUMNS, "year", "college_name", *aggregates)
    )
