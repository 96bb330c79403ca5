"""Queries on the star schema and its dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators.name_variants import group_name_variants
from rankcast.operators.star import summarize_dimension_usage, with_dimension_names
from rankcast.plans.star import add_new_names, import_dimensions, read_star, write_star
from rankcast.queries import inputs
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import write_and_read_back, read_input


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flat table into dimensions and facts, and return the facts with dimension names."""
    warehouse = inputs.create_warehouse(spark)
    with warehouse.begin() as transaction:
        write_star(transaction, read_input(spark, data_dir, "cutoffs"))
    return with_dimension_names(read_star(warehouse))


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flat table's names into the dimensions, preserving existing surrogate keys."""
    cutoffs = read_input(spark, data_dir, "cutoffs")
    before = inputs.read_star_schema(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    with warehouse.begin() as transaction:
        import_dimensions(transaction, before.colleges, before.programs)
    with warehouse.begin() as transaction:
        add_new_names(transaction, cutoffs)

    after = read_star(warehouse)
    college_names = cutoffs.select("institute")
    program_names = cutoffs.select("academic_program_name")
    college_usage = summarize_dimension_usage(
        before.colleges, after.colleges, college_names
    )
    program_usage = summarize_dimension_usage(
        before.programs, after.programs, program_names
    )
    return college_usage.select(F.lit("college").alias("dimension"), "*").unionByName(
        program_usage.select(F.lit("program").alias("dimension"), "*")
    )


def rankings_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all facts with their dimension names, keeping rows with unmatched foreign keys."""
    return write_and_read_back(
        with_dimension_names(inputs.read_star_schema(spark, data_dir)),
        new_scratch_path(spark, "named-rankings"),
    )


def college_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each college's name variants, which would otherwise fragment its history."""
    return group_name_variants(read_input(spark, data_dir, "colleges"))
