"""Queries over stored web pages."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import pages
from rankcast.plans.load import FLAT_TABLE
from rankcast.plans.scrape import load_pages, scrape_to_folder
from rankcast.queries import inputs
from rankcast.schemas import CUTOFF_VALUE_COLUMNS
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import get_input_path, read_input, repartition_for_parsing


def scrape_pages_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each page's first table as a snapshot file, and report why any page failed."""
    workspace = new_scratch_path(spark, "scrape")
    pages_location = get_input_path(data_dir, "portal_pages")
    return scrape_to_folder(
        spark, pages_location, f"{workspace}/snapshots", f"{workspace}/failures"
    )


def pages_to_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid page per URL, year and round into the flat table."""
    warehouse = inputs.create_warehouse(spark)
    load_pages(warehouse, get_input_path(data_dir, "portal_pages"))
    page_id = pages.parse_page_id("path").alias("page_id")
    return warehouse.read(FLAT_TABLE).select(
        page_id, "record_no", *CUTOFF_VALUE_COLUMNS
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's first table into one row per cell."""
    return pages.explode_table_cells(_load_scraped_pages(spark, data_dir))


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which refetched pages have a changed table and need reloading."""
    return pages.diff_refetched_pages(_load_scraped_pages(spark, data_dir))


def _load_scraped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.scrape_tables(
        repartition_for_parsing(read_input(spark, data_dir, "portal_pages"), "page_id")
    )
