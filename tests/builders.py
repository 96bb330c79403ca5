"""Helpers for building small test datasets."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rankcast import schemas
from rankcast.operators.star import StarSchema
from rankcast.sources.tables import create_local_df
from tests.messy_data import HEADER

FINAL_CUTOFFS_SCHEMA = schemas.schema(
    schemas.OFFERING_NAME_FIELDS, year=schemas.INT, final_cutoff=schemas.DOUBLE
)


def make_fact(
    year: int, round_number: int, cutoff, quota="AI", college_id=1, program_id=1
) -> tuple:
    """Build an ``OPEN``, ``Gender-Neutral`` fact row without the ID column."""
    return (
        college_id,
        program_id,
        quota,
        "OPEN",
        "Gender-Neutral",
        1.0,
        cutoff,
        year,
        round_number,
    )


def rankings(
    spark: SparkSession, facts: Sequence[tuple], first_id: int = 1
) -> DataFrame:
    rows = [(fact_id, *row) for fact_id, row in enumerate(facts, start=first_id)]
    return create_local_df(spark, rows, schemas.RANKINGS)


def make_dimension(spark: SparkSession, *names: str) -> DataFrame:
    return create_local_df(spark, enumerate(names, start=1), schemas.DIMENSION)


def make_star_schema(
    spark: SparkSession,
    facts: Sequence[tuple],
    colleges=("Hill College", "Vale College"),
) -> StarSchema:
    return StarSchema(
        rankings(spark, facts),
        make_dimension(spark, *colleges),
        make_dimension(spark, "Civil"),
    )


def make_record_line(college: str, cutoff: object) -> str:
    return f"{college}#Civil#AI#OPEN#Gender-Neutral#1#{cutoff}"


def save_snapshot(root: Path, relative_path: str, *records: str) -> Path:
    file_path = root / relative_path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_text("\n".join([HEADER, *records, ""]), encoding="utf-8")
    return file_path
