"""Input helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import snapshots
from rankcast.operators.history import build_history, final_cutoffs
from rankcast.operators.records import stored_records
from rankcast.operators.star import StarSchema
from rankcast.sources.file_tree import write_files
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import read_input, repartition_for_parsing
from rankcast.sources.warehouse import Warehouse

_ROWS_PER_BUCKET = 50_000_000


def create_warehouse(
    spark: SparkSession, sized_for: DataFrame | None = None
) -> Warehouse:
    """Create an empty warehouse, deriving its bucket count from the row count of ``sized_for``."""
    num_buckets = 1 if sized_for is None else sized_for.count() // _ROWS_PER_BUCKET + 1
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), num_buckets)


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and its two dimension tables."""
    table_names = ("rankings", "colleges", "academic_programs")
    return StarSchema(*[read_input(spark, data_dir, name) for name in table_names])


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature history. It is not cached, so each action recomputes it."""
    return build_history(read_star_schema(spark, data_dir))


def load_final_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offering's final cut-off per year."""
    return final_cutoffs(read_star_schema(spark, data_dir))


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored snapshot files, repartitioned for parallel parsing."""
    return repartition_for_parsing(
        read_input(spark, data_dir, "snapshot_files"), "path"
    )


def load_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot record with its parsed fields or its rejection reason."""
    return snapshots.check_records(stored_records(snapshot_files(spark, data_dir)))


def unpack_snapshot_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the stored snapshot files into a directory tree and return its root."""
    root = new_scratch_path(spark, "tree")
    write_files(snapshot_files(spark, data_dir), root)
    return root
