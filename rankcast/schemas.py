"""Column groups and table schemas shared by several jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

OFFERING_ID_COLUMNS = ("college_id", "academic_program_name_id")
OFFERING_NAME_COLUMNS = ("college_name", "academic_program_name")
SEGMENT_COLUMNS = ("quota", "seat_type", "gender")
RANK_COLUMNS = ("opening_rank", "closing_rank")
PERIOD_COLUMNS = ("year", "round")

SERIES_KEY = (*OFFERING_ID_COLUMNS, *SEGMENT_COLUMNS)
RANKING_KEY = (*SERIES_KEY, *PERIOD_COLUMNS)
LABEL_COLUMNS = ("institute", "academic_program_name", *SEGMENT_COLUMNS)
CUTOFF_KEY = (*LABEL_COLUMNS, *PERIOD_COLUMNS)
CUTOFF_VALUE_COLUMNS = (*LABEL_COLUMNS, *RANK_COLUMNS, *PERIOD_COLUMNS)
PUBLISHED_LIST_KEY = ("institute", *PERIOD_COLUMNS)
HISTORY_KEY = (*OFFERING_NAME_COLUMNS, *PERIOD_COLUMNS, *RANK_COLUMNS)
PAGE_KEY = ("url", *PERIOD_COLUMNS)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` plus one nullable field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SHARED_CUTOFF_FIELDS = schema(
    quota=STRING,
    seat_type=STRING,
    gender=STRING,
    opening_rank=DOUBLE,
    closing_rank=DOUBLE,
    year=INT,
    round=INT,
)

OFFERING_NAME_FIELDS = schema(college_name=STRING, academic_program_name=STRING)
OFFERING_ID_FIELDS = schema(college_id=LONG, academic_program_name_id=LONG)
DIMENSION = schema(id=LONG, name=STRING)
RANKINGS = schema(schema(id=LONG), OFFERING_ID_FIELDS, _SHARED_CUTOFF_FIELDS)
NAMED_RANKINGS = schema(
    schema(id=LONG), OFFERING_ID_FIELDS, OFFERING_NAME_FIELDS, _SHARED_CUTOFF_FIELDS
)
CUTOFFS = schema(
    schema(id=LONG, institute=STRING, academic_program_name=STRING),
    _SHARED_CUTOFF_FIELDS,
)

SNAPSHOT_FILES = schema(path=STRING, modified_at=TIMESTAMP, content=BINARY)

PORTAL_PAGES = schema(
    page_id=LONG, url=STRING, year=INT, round=INT, fetched_at=TIMESTAMP, html=STRING
)

TREND_REQUESTS = schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    college_type=STRING,
    branch_number=INT,
    rank_number=INT,
    list_branches=BOOLEAN,
)

FORECAST_REQUESTS = schema(
    schema(request_id=LONG, requested_at=TIMESTAMP),
    OFFERING_NAME_FIELDS,
    year=INT,
    round=INT,
)

HISTORY = schema(
    year=INT,
    round=INT,
    opening_rank=DOUBLE,
    closing_rank=DOUBLE,
    prev_year_closing_rank=DOUBLE,
    delta_closing_rank_1yr=DOUBLE,
    delta_closing_rank_2yr_avg=DOUBLE,
    is_final_round=INT,
    round_relative_rank_diff=DOUBLE,
    closing_rank_percent_change_from_round1=DOUBLE,
    mean_closing_rank_last_2yrs=DOUBLE,
    weighted_moving_avg=DOUBLE,
    college_name=STRING,
    academic_program_name=STRING,
)

HISTORY_FEATURES = tuple(name for name in HISTORY.names if name not in HISTORY_KEY)
HISTORY_MEASURES = tuple(field.name for field in HISTORY if field.dataType == DOUBLE)
