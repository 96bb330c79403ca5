"""Read Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast import schemas

INPUT_SCHEMAS = {
    "rankings": schemas.RANKINGS,
    "colleges": schemas.DIMENSION,
    "academic_programs": schemas.DIMENSION,
    "cutoffs": schemas.CUTOFFS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "portal_pages": schemas.PORTAL_PAGES,
    "trend_requests": schemas.TREND_REQUESTS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted statistics) via Arrow, avoiding Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_for_parsing(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` so that expensive parsing is spread across all cores.

    Pages and files compress so well that a single input split can take minutes to parse. If ``df``
    already has enough partitions it is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )
