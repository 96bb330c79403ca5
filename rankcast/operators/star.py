"""The star schema: a fact table of rankings with a college and a program dimension."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.operators.ordered import with_row_numbers
from rankcast.schemas import NAMED_RANKINGS, RANKINGS


class StarSchema(NamedTuple):
    """The fact table and its two dimensions, each with unique ids and unique names."""

    rankings: DataFrame
    colleges: DataFrame
    programs: DataFrame


def select_college_names(colleges: DataFrame) -> DataFrame:
    """Select the college dimension with the column names used by facts and reports."""
    return colleges.select(
        F.col("id").alias("college_id"), F.col("name").alias("college_name")
    )


def select_program_names(programs: DataFrame) -> DataFrame:
    """Select the program dimension with the column names used by facts and reports."""
    return programs.select(
        F.col("id").alias("academic_program_name_id"),
        F.col("name").alias("academic_program_name"),
    )


def with_dimension_names(star: StarSchema) -> DataFrame:
    """Join college and program names onto the facts. Unmatched ids get a null name.

    The college dimension grows with the data, so there is no broadcast hint. Spark broadcasts a
    dimension while it is small, and otherwise uses a shuffle join and splits skewed partitions.
    """
    return (
        star.rankings.join(select_college_names(star.colleges), "college_id", "left")
        .join(select_program_names(star.programs), "academic_program_name_id", "left")
        .select(*NAMED_RANKINGS.names)
    )


def with_known_program(rankings: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``known_program_id``, a compact surrogate for the program name that is null if unmatched."""
    program_ids = programs.select(F.col("id").alias("known_program_id"))
    join_condition = F.col("academic_program_name_id") == F.col("known_program_id")
    return rankings.join(program_ids, join_condition, "left")


def build_new_dimension_rows(dimension: DataFrame, names: DataFrame) -> DataFrame:
    """Build dimension rows for the values in ``names`` (one column) missing from ``dimension``.

    Ids continue from the current maximum in name order, so they don't depend on row order.
    """
    max_id = dimension.agg(F.max("id")).first()[0] or 0
    new_names = names.toDF("name").distinct().join(dimension, "name", "left_anti")
    return with_row_numbers(new_names, ["name"], "id", start=max_id + 1).select(
        "id", "name"
    )


def to_facts(cutoffs: DataFrame, colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """Replace the flat table's names with dimension ids. Unmatched names get a null id."""
    return (
        cutoffs.withColumnRenamed("institute", "college_name")
        .join(select_program_names(programs), "academic_program_name", "left")
        .join(select_college_names(colleges), "college_name", "left")
        .select(*RANKINGS.names)
    )


def summarize_dimension_usage(
    existing_dim: DataFrame, merged_dim: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each member of a merged dimension with its existing id and its row count in ``names``."""
    usage_counts = names.toDF("name").groupBy("name").count()
    return (
        merged_dim.join(
            existing_dim.withColumnRenamed("id", "existing_id"), "name", "left"
        )
        .join(usage_counts, "name", "left")
        .select(
            "name",
            "id",
            "existing_id",
            F.coalesce("count", F.lit(0)).alias("fact_rows"),
        )
    )
