"""Parse stored web pages into table cells and snapshot text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from rankcast.functions import html_table
from rankcast.functions.delimited import SEPARATOR
from rankcast.operators.ordered import with_row_numbers
from rankcast.schemas import PAGE_KEY, BOOLEAN, STRING, schema
from rankcast.sources.scratch import materialize

# Pickle the parser module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(html_table)

_GRID_TYPE = ArrayType(ArrayType(schema(is_header=BOOLEAN, cell_text=STRING)))
_FETCH_ORDER = ("fetched_at", "page_id")

# Parsed cells use many times the memory of their HTML, so flush them after this much input.
_MAX_BUFFERED_CHARS = 2**19


def scrape_tables(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its first table, as ``grid`` and as ``snapshot_text``.

    ``status`` is 'refused' for a URL that isn't http(s), 'no_table', 'empty' for a table whose
    text would be blank, or 'ok'. Only 'ok' pages have a ``snapshot_text`` and a ``row_count``.
    Cells are delimited by ``#`` without escaping, matching the archive's file format.
    """
    is_http_url = F.coalesce(F.col("url").rlike(r"\Ahttps?:"), F.lit(False))
    grid_type = to_arrow_type(_GRID_TYPE)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grids, buffered_chars = [], 0
            for parsed_count, page in enumerate(batch["html"], 1):
                html = page.as_py()
                grids.append(html_table.parse_first_table(html))
                buffered_chars += len(html or "")
                if (
                    buffered_chars >= _MAX_BUFFERED_CHARS
                    or parsed_count == batch.num_rows
                ):
                    chunk = batch[
                        parsed_count - len(grids) : parsed_count
                    ].drop_columns("html")
                    yield chunk.append_column("grid", pa.array(grids, grid_type))
                    grids, buffered_chars = [], 0

    tables = pages.withColumn(
        "html", F.when(is_http_url, F.make_valid_utf8("html"))
    ).mapInArrow(parse_batches, schema(pages.drop("html").schema, grid=_GRID_TYPE))
    lines = F.transform("grid", lambda row: F.array_join(row["cell_text"], SEPARATOR))
    status = (
        F.when(~is_http_url, "refused")
        .when(F.col("grid").isNull(), "no_table")
        .when(F.exists(lines, lambda line: line != ""), "ok")
        .otherwise("empty")
    )
    return tables.withColumn("status", status).withColumns(
        {
            "row_count": F.when(is_ok(), F.size("grid")),
            "snapshot_text": F.when(
                is_ok(), F.concat(F.array_join(lines, "\n"), F.lit("\n"))
            ),
        }
    )


def is_ok() -> Column:
    """Return whether a scraped page produced a snapshot."""
    return F.col("status") == "ok"


def snapshot_path() -> Column:
    """Return the path where the loader expects a page's snapshot."""
    return F.format_string("%04d/round%d_page%d.psv", "year", "round", "page_id")


def parse_page_id(path_col: str) -> Column:
    """Extract the page id from a ``snapshot_path``, or null for any other path."""
    return F.regexp_extract(path_col, r"_page(-?[0-9]+)\.psv\z", 1).try_cast("long")


def explode_table_cells(scraped: DataFrame) -> DataFrame:
    """Return one row per cell. Unlike in the delimited text, a ``#`` inside a cell is safe here."""
    rows = scraped.select("page_id", F.posexplode("grid").alias("row_index", "cells"))
    cells = rows.select(
        "page_id", "row_index", F.posexplode("cells").alias("cell_index", "cell")
    )
    return cells.select(
        "page_id",
        (F.col("row_index") + 1).alias("row_no"),
        (F.col("cell_index") + 1).alias("cell_no"),
        "cell.*",
        F.col("cell.cell_text").contains(SEPARATOR).alias("has_separator"),
    )


def get_latest_snapshots(scraped: DataFrame) -> DataFrame:
    """Return the fetch counts and the latest 'ok' page, if any, per URL, year and round."""
    fetches = scraped.where(F.col("status") != "refused").select(
        *PAGE_KEY,
        F.lit(1).alias("fetch_count"),
        (~is_ok()).cast("int").alias("failed_count"),
        *[F.when(is_ok(), F.col(name)).alias(name) for name in _FETCH_ORDER],
        "snapshot_text",
    )
    return merge_current_snapshots(fetches)


def merge_current_snapshots(parts: DataFrame) -> DataFrame:
    """Merge results of ``get_latest_snapshots`` over disjoint sets of pages, in any order."""
    latest = F.max(F.struct(*_FETCH_ORDER, "snapshot_text"))
    count_cols = ("fetch_count", "failed_count")
    return (
        parts.groupBy(*PAGE_KEY)
        .agg(*[F.sum(name).alias(name) for name in count_cols], latest.alias("latest"))
        .select(*PAGE_KEY, *count_cols, "latest.*")
    )


def diff_refetched_pages(scraped: DataFrame) -> DataFrame:
    """Count the lines added and removed between consecutive 'ok' fetches of the same page key.

    A URL can be polled any number of times, so pages are numbered in a global sort and self-joined
    to their predecessor. A window would put all fetches of a URL into one task.
    """
    ok_pages = materialize(
        scraped.where(is_ok()).select(*PAGE_KEY, *_FETCH_ORDER, "snapshot_text")
    )
    fetches = with_row_numbers(
        ok_pages.select(
            *PAGE_KEY, *_FETCH_ORDER, F.sha2("snapshot_text", 256).alias("digest")
        ),
        [*PAGE_KEY, *_FETCH_ORDER],
        "position",
    )
    previous_fetches = fetches.select(
        *PAGE_KEY,
        (F.col("position") + 1).alias("position"),
        F.col("page_id").alias("previous_page_id"),
        F.col("digest").alias("previous_digest"),
    )
    pairs = fetches.join(previous_fetches, [*PAGE_KEY, "position"])
    changed_pairs = pairs.where(F.col("digest") != F.col("previous_digest"))
    line_diffs = _diff_lines(changed_pairs, ok_pages)
    added = F.zeroifnull("lines_added")
    removed = F.zeroifnull("lines_removed")
    return pairs.join(line_diffs, "page_id", "left").select(
        "page_id",
        "previous_page_id",
        "url",
        added.alias("lines_added"),
        removed.alias("lines_removed"),
        (added + removed > 0).alias("changed"),
    )


def _diff_lines(pairs: DataFrame, ok_pages: DataFrame) -> DataFrame:
    sign_by_page_id = F.create_map("page_id", F.lit(1), "previous_page_id", F.lit(-1))
    signed_pages = pairs.select(
        "page_id", F.explode(sign_by_page_id).alias("side_id", "sign")
    )
    net_count = F.col("surplus")
    return (
        ok_pages.select(F.col("page_id").alias("side_id"), "snapshot_text")
        .join(signed_pages.hint("shuffle_hash"), "side_id")
        .withColumn("line", F.explode(F.split("snapshot_text", "\n")))
        .groupBy("page_id", "line")
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("page_id")
        .agg(
            F.sum(F.greatest(net_count, F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-net_count, F.lit(0))).alias("lines_removed"),
        )
    )
