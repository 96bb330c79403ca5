"""Queries that load snapshot files and report on the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import snapshots, versions
from rankcast.operators.records import stored_records
from rankcast.plans import load
from rankcast.plans.load import AUDIT, CURRENT_CUTOFFS, FLAT_TABLE, LoadMode
from rankcast.queries import inputs
from rankcast.schemas import CUTOFF_KEY, CUTOFF_VALUE_COLUMNS, PERIOD_COLUMNS
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import write_and_read_back, read_input

FIRST_RUN_AT = datetime(2023, 7, 1, tzinfo=UTC)


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory tree of snapshot files into a new flat table."""
    warehouse = inputs.create_warehouse(spark)
    load.load_folder(warehouse, inputs.unpack_snapshot_files(spark, data_dir))
    return warehouse.read(FLAT_TABLE)


def snapshot_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the files to the existing flat table, continuing its id sequence."""
    table = _load_onto_cutoffs(spark, data_dir, LoadMode.APPEND, times=1)
    return table.select("id", "stored_id", *CUTOFF_VALUE_COLUMNS)


def snapshot_replace_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rounds that the files cover, loading twice to demonstrate idempotency."""
    table = _load_onto_cutoffs(spark, data_dir, LoadMode.REPLACE_ROUNDS, times=2)
    return table.select("stored_id", *CUTOFF_VALUE_COLUMNS)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the files into the current cut-offs, and return each row with its merge action."""
    warehouse = inputs.create_warehouse(spark)
    load.import_current_cutoffs(warehouse, read_input(spark, data_dir, "cutoffs"))
    actions = load.upsert_files(warehouse, inputs.snapshot_files(spark, data_dir))
    merged = warehouse.read(CURRENT_CUTOFFS).join(actions, list(CUTOFF_KEY), "left")
    is_unmatched = F.col("action").isNull()
    previous_rank = F.when(is_unmatched, F.col("closing_rank")).otherwise(
        F.col("previous_closing_rank")
    )
    action = F.coalesce("action", F.lit("kept")).alias("action")
    return merged.select(
        *CUTOFF_VALUE_COLUMNS, action, previous_rank.alias("previous_closing_rank")
    )


def snapshot_replace_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply republished lists to the current cut-offs, deleting rows they no longer contain."""
    warehouse = inputs.create_warehouse(spark)
    load.import_current_cutoffs(warehouse, read_input(spark, data_dir, "cutoffs"))
    load.replace_lists(warehouse, inputs.snapshot_files(spark, data_dir))
    return warehouse.read(CURRENT_CUTOFFS)


def snapshot_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery with a partial load, an uncommitted load, and then a full load.

    Returns per-file totals from the resulting table, which match those of a single clean load.
    """
    files = inputs.snapshot_files(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    first_load = load.load_files(
        warehouse, files.filter(F.col("modified_at") < FIRST_RUN_AT)
    )
    uncommitted_transaction = warehouse.begin()
    pending_files = load.not_yet_loaded(uncommitted_transaction, files)
    load.write_load(uncommitted_transaction, stored_records(pending_files))
    load.load_files(warehouse, files)

    in_first_run = (F.col("load_no") == first_load.load_no).alias("in_first_run")
    return (
        warehouse.read(FLAT_TABLE)
        .groupBy("path")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("closing_rank").alias("closing_rank_sum"),
        )
        .join(warehouse.read(AUDIT), "path")
        .select("path", *PERIOD_COLUMNS, in_first_run, "row_count", "closing_rank_sum")
    )


def snapshot_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loadable files with their year and round, and the reason the others are ignored."""
    return snapshots.discover(read_input(spark, data_dir, "snapshot_files"))


def snapshot_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's header columns, flagging mismatches with the expected schema."""
    return snapshots.header_schema(read_input(spark, data_dir, "snapshot_files"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted and skipped records per file, excluding files with no data rows."""
    counts = snapshots.counts_per_file(inputs.load_validated_records(spark, data_dir))
    audit = counts.filter(F.col("inserted") + F.col("skipped") > 0).drop("modified_at")
    return write_and_read_back(audit, new_scratch_path(spark, "audit"))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected record, and return its source location and rejection reason."""
    rejects = snapshots.skipped(inputs.load_validated_records(spark, data_dir))
    return write_and_read_back(rejects, new_scratch_path(spark, "quarantine")).drop(
        "record"
    )


def snapshot_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cut-offs that loading the republished lists would insert, delete or update."""
    existing = versions.get_latest_by_id(
        read_input(spark, data_dir, "cutoffs"), CUTOFF_KEY
    )
    incoming = versions.get_latest_by_file(
        snapshots.accepted(inputs.load_validated_records(spark, data_dir))
    )
    return versions.find_revisions(existing, incoming)


def cutoffs_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a flat table after repeated loads, keeping each cut-off's latest version."""
    compacted = versions.compact(read_input(spark, data_dir, "cutoffs"))
    return write_and_read_back(compacted, new_scratch_path(spark, "compacted"))


def _load_onto_cutoffs(
    spark: SparkSession, data_dir: str, mode: LoadMode, times: int
) -> DataFrame:
    warehouse = inputs.create_warehouse(spark)
    load.import_cutoffs(warehouse, read_input(spark, data_dir, "cutoffs"))
    for _ in range(times):
        load.load_files(warehouse, inputs.snapshot_files(spark, data_dir), mode)
    was_imported = F.col("path").isNull()
    return warehouse.read(FLAT_TABLE).withColumn(
        "stored_id", F.when(was_imported, F.col("id"))
    )
