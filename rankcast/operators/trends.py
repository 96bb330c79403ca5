"""Trend views: final cut-offs by year for one program and one college type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.colleges import college_type, get_college_types
from rankcast.functions.joins import lookup_join
from rankcast.functions.ranks import round_rank
from rankcast.operators.ordered import with_row_numbers
from rankcast.schemas import OFFERING_NAME_COLUMNS, RANK_COLUMNS
from rankcast.sources.scratch import materialize

VIEW_KEY = ("college_type", "academic_program_name")

# A view's rank range runs from its best cut-off minus BAND_BELOW to the applicant's rank plus BAND_ABOVE.
BAND_BELOW = 5_000.0
BAND_ABOVE = 15_000.0

_POINT_COLUMNS = ("year", *RANK_COLUMNS)


def build_program_catalog(offerings: DataFrame) -> DataFrame:
    """Number the programs in order of first appearance in the sorted history.

    ``offerings`` is the history or any other table with the same college and program name pairs.
    """
    programs = (
        offerings.filter(F.col("academic_program_name").isNotNull())
        .groupBy("academic_program_name")
        .agg(F.min("college_name").alias("first_college_name"))
    )
    numbered = with_row_numbers(
        programs, ["first_college_name", "academic_program_name"], "number"
    )
    return numbered.select(
        F.col("number").cast("int").alias("branch_number"), *programs.columns
    )


def get_final_points(history: DataFrame) -> DataFrame:
    """Return the points of all trend lines: final-round rows with a non-null program name."""
    is_trend_point = (F.col("is_final_round") == 1) & F.col(
        "academic_program_name"
    ).isNotNull()
    return history.filter(is_trend_point).select(
        *OFFERING_NAME_COLUMNS, *_POINT_COLUMNS
    )


def get_view_points(history: DataFrame) -> DataFrame:
    """Return the points of every view. A college with two types appears in both views."""
    return get_final_points(history).withColumn(
        "college_type", F.explode(get_college_types())
    )


def build_trend_view(
    history: DataFrame, type_name: str, program: str, rank: int
) -> DataFrame:
    """Return one view's points, flagging each college's latest point and the one nearest to ``rank``."""
    in_view = (F.col("college_type") == type_name) & (
        F.col("academic_program_name") == program
    )
    points = materialize(get_view_points(history).filter(in_view))
    best_cutoff = points.agg(F.min("closing_rank")).first()[0]
    reference_points = points.groupBy("college_name").agg(
        _nearest_point(rank), _last_point()
    )
    point = F.struct(*_POINT_COLUMNS)
    return lookup_join(points, reference_points, ["college_name"], "left").select(
        *OFFERING_NAME_COLUMNS,
        *_POINT_COLUMNS,
        point.eqNullSafe(F.col("nearest")).alias("is_nearest"),
        point.eqNullSafe(F.col("last")).alias("is_last"),
        (F.lit(best_cutoff).cast("double") - BAND_BELOW).alias("band_low"),
        F.lit(rank + BAND_ABOVE).alias("band_high"),
    )


def build_trend_lines(history: DataFrame, rank: int) -> DataFrame:
    """Return each offering's trend line as text, with its latest point and the one nearest to ``rank``."""

    def format_point(point: Column) -> Column:
        cutoff = round_rank(point["closing_rank"]).cast("string")
        return F.concat_ws(":", point["year"], F.coalesce(cutoff, F.lit("")))

    trend_lines = (
        get_final_points(history)
        .groupBy(*OFFERING_NAME_COLUMNS)
        .agg(
            F.collect_list(F.struct(*_POINT_COLUMNS)).alias("points"),
            _last_point(),
            _nearest_point(rank),
        )
    )
    return trend_lines.select(
        *OFFERING_NAME_COLUMNS,
        college_type().alias("college_type"),
        F.size("points").alias("point_count"),
        F.array_join(F.transform(F.sort_array("points"), format_point), ",").alias(
            "series"
        ),
        *[
            F.col(point_col)[field].alias(f"{point_col}_{field}")
            for point_col in ("last", "nearest")
            for field in ("year", "closing_rank")
        ],
    )


def _last_point() -> Column:
    return F.max(F.struct(*_POINT_COLUMNS)).alias("last")


def _nearest_point(rank: int) -> Column:
    distance = F.abs(F.col("closing_rank") - rank)
    sort_key = F.when(distance.isNotNull(), F.struct(distance, *_POINT_COLUMNS))
    return F.min_by(F.struct(*_POINT_COLUMNS), sort_key).alias("nearest")
