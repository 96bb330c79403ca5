"""Streaming ingestion of raw snapshot files and fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rankcast.operators.pages import (
    get_latest_snapshots,
    merge_current_snapshots,
    scrape_tables,
)
from rankcast.plans.load import (
    UNREAD_FILES,
    not_yet_loaded,
    retry_unread,
    write_listed_files,
)
from rankcast.schemas import (
    PAGE_KEY,
    INT,
    LONG,
    PERIOD_COLUMNS,
    PORTAL_PAGES,
    STRING,
    TIMESTAMP,
    schema,
)
from rankcast.sources.change_log import ChangeLog
from rankcast.sources.file_tree import watch_files
from rankcast.sources.tables import repartition_for_parsing
from rankcast.sources.warehouse import Transaction, Warehouse
from rankcast.streaming.runner import Pace, fold_into, read_inbox, start_stream

CURRENT_SNAPSHOTS = ChangeLog(
    "current_snapshots",
    schema(
        url=STRING,
        year=INT,
        round=INT,
        fetch_count=LONG,
        failed_count=LONG,
        fetched_at=TIMESTAMP,
        page_id=LONG,
        snapshot_text=STRING,
    ),
    PERIOD_COLUMNS,
    bucket_by="url",
    key=PAGE_KEY,
)


def watch_snapshots(
    warehouse: Warehouse, root: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that ingests new files under ``root`` into the same tables as the batch load.

    Spark's file source emits each file only once, so unreadable files are retried in every
    subsequent micro-batch and on stream startup.
    """

    def load_batch(transaction: Transaction, listing_df: DataFrame) -> None:
        retry_df = transaction.read(UNREAD_FILES)
        new_df = not_yet_loaded(transaction, listing_df).join(
            retry_df, "path", "left_anti"
        )
        write_listed_files(transaction, root, new_df.unionByName(retry_df))

    retry_unread(warehouse, root)
    file_stream = watch_files(warehouse.spark, root, pace.max_batch_bytes)
    return start_stream(file_stream, warehouse, "snapshots", load_batch, pace)


def watch_pages(
    warehouse: Warehouse, input_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that upserts the latest valid snapshot per page key into ``CURRENT_SNAPSHOTS``."""

    def upsert_batch(transaction: Transaction, pages_df: DataFrame) -> None:
        latest_df = get_latest_snapshots(
            scrape_tables(repartition_for_parsing(pages_df, "page_id"))
        )
        fold_into(transaction, CURRENT_SNAPSHOTS, latest_df, merge_current_snapshots)

    page_stream = read_inbox(warehouse.spark, input_dir, PORTAL_PAGES, pace)
    return start_stream(
        page_stream, warehouse, CURRENT_SNAPSHOTS.name, upsert_batch, pace
    )
