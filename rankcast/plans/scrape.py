"""Jobs that scrape stored web pages into snapshot files or load them directly as cut-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.operators import pages as page_tables
from rankcast.operators.snapshots import text_records
from rankcast.plans.load import LoadReport, not_yet_loaded, write_load
from rankcast.schemas import (
    PAGE_KEY,
    INT,
    LONG,
    PORTAL_PAGES,
    STRING,
    TIMESTAMP,
    schema,
)
from rankcast.sources.change_log import ChangeLog, record_change
from rankcast.sources.file_tree import write_files
from rankcast.sources.scratch import materialize
from rankcast.sources.tables import repartition_for_parsing
from rankcast.sources.warehouse import Table, Warehouse

UNUSABLE_ADDRESSES = Table(
    "unusable_addresses", schema(url=STRING, year=INT, round=INT)
)
LOADED_PAGES = ChangeLog(
    "loaded_pages",
    schema(UNUSABLE_ADDRESSES.schema, fetched_at=TIMESTAMP, page_id=LONG),
    key=PAGE_KEY,
)


def scrape_to_folder(
    spark: SparkSession, pages_location: str, root: str, failures_location: str
) -> DataFrame:
    """Write each valid page as a snapshot file under ``root`` and record why the others failed.

    Returns all pages with their status and text.
    """
    scraped = _scrape_pages(spark, pages_location)
    files = _with_source_columns(scraped.filter(page_tables.is_ok()))
    write_files(files.withColumn("content", F.encode("snapshot_text", "UTF-8")), root)
    failures = scraped.filter(~page_tables.is_ok()).select(
        "page_id", *PAGE_KEY, "status"
    )
    failures.hint("rebalance").write.parquet(failures_location)
    return scraped.select("page_id", "status", "row_count", "snapshot_text")


def load_pages(warehouse: Warehouse, pages_location: str) -> LoadReport:
    """Load the latest valid page per (url, year, round) key, and record the keys that have none.

    Each page is treated as the file that ``scrape_to_folder`` would write for it. A newer page
    replaces the existing rows for its key, so incremental runs match a single run over all pages.
    """
    scraped = _scrape_pages(warehouse.spark, pages_location)
    latest = page_tables.get_latest_snapshots(scraped.filter(page_tables.is_ok()))
    fetch_version = F.struct("fetched_at", "page_id")
    with warehouse.begin() as transaction:
        loaded = transaction.read(LOADED_PAGES).select(
            *PAGE_KEY,
            fetch_version.alias("old_fetch"),
            page_tables.snapshot_path().alias("old_path")
        )
        pages = lookup_join(latest, loaded, PAGE_KEY, "left")
        is_newer = F.col("old_fetch").isNull() | (fetch_version > F.col("old_fetch"))
        sources = materialize(_with_source_columns(pages.filter(is_newer)))
        record_change(transaction, LOADED_PAGES, sources)

        attempted_keys = (
            transaction.read(UNUSABLE_ADDRESSES)
            .union(scraped.select(*PAGE_KEY))
            .distinct()
        )
        failed_keys = lookup_join(
            attempted_keys, transaction.stored_rows(LOADED_PAGES), PAGE_KEY, "left_anti"
        )
        transaction.replace(UNUSABLE_ADDRESSES, failed_keys)
        records = text_records(
            not_yet_loaded(transaction, sources), F.col("snapshot_text")
        )
        refetched = sources.select("path", "old_path").dropna()
        return write_load(transaction, records, superseded=refetched)


def _scrape_pages(spark: SparkSession, pages_location: str) -> DataFrame:
    pages = repartition_for_parsing(
        spark.read.schema(PORTAL_PAGES).parquet(pages_location), "page_id"
    )
    return materialize(page_tables.scrape_tables(pages).drop("grid"))


def _with_source_columns(pages: DataFrame) -> DataFrame:
    source_columns = {
        "path": page_tables.snapshot_path(),
        "modified_at": F.col("fetched_at"),
    }
    return pages.withColumns(source_columns)
