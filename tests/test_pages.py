"""Tests the page scraping jobs against the standard library's HTML parser."""

from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest

from rankcast.operators.pages import parse_page_id, scrape_tables
from rankcast.queries import pages
from rankcast.schemas import PORTAL_PAGES
from rankcast.sources.tables import create_local_df
from tests.brute_force import (
    Record,
    group_pages_by_key,
    read_scraped_pages,
    parse_records,
)
from tests.builders import make_record_line
from tests.compare import assert_same_rows


def filter_usable_pages(fetches: list[dict]) -> list[dict]:
    return [page for page in fetches if page["status"] == "ok"]


def parse_page_records(usable_pages: list[dict]) -> list[Record]:
    return [
        record
        for page in usable_pages
        for record in parse_records(
            page["text"],
            page["page_id"],
            page["fetched_at"],
            (page["year"], page["round"]),
        )
    ]


def get_latest_records(data_dir: str) -> list[Record]:
    fetch_groups = group_pages_by_key(data_dir).values()
    return parse_page_records(
        [page for fetches in fetch_groups for page in filter_usable_pages(fetches)[-1:]]
    )


def test_scrape_returns_status_and_text_per_page(spark, data_dir):
    expected = [
        (
            page["page_id"],
            page["status"],
            page["text"] and len(page["grid"]),
            page["text"],
        )
        for page in read_scraped_pages(data_dir)
    ]
    assert_same_rows(pages.scrape_pages_to_snapshots(spark, data_dir), expected)


def test_extracts_one_row_per_table_cell(spark, data_dir):
    expected = [
        (page["page_id"], row_no, cell_no, is_header, text, "#" in text)
        for page in read_scraped_pages(data_dir)
        for row_no, row in enumerate(page["grid"], start=1)
        for cell_no, (is_header, text) in enumerate(row, start=1)
    ]
    assert_same_rows(pages.page_table_cells(spark, data_dir), expected)


def test_counts_lines_added_and_removed_between_fetches(spark, data_dir, as_if_large):
    expected = []
    for (url, _, _), fetches in group_pages_by_key(data_dir).items():
        for before, after in pairwise(filter_usable_pages(fetches)):
            old_lines, new_lines = (
                Counter(page["text"].split("\n")) for page in (before, after)
            )
            counts = (new_lines - old_lines).total(), (old_lines - new_lines).total()
            expected.append(
                (
                    after["page_id"],
                    before["page_id"],
                    url,
                    *counts,
                    old_lines != new_lines,
                )
            )
    assert_same_rows(pages.page_refetch_changes(spark, data_dir), expected)


def test_loads_only_latest_usable_page_per_key(spark, data_dir):
    expected = [
        (r.source, r.number, *r.values)
        for r in get_latest_records(data_dir)
        if not r.fault
    ]
    assert_same_rows(pages.pages_to_cutoffs(spark, data_dir), expected)


def test_scrape_tables_limits_output_batch_size(spark):
    empty_df = create_local_df(spark, [], PORTAL_PAGES)
    df_class = type(empty_df)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_spy:
        scrape_tables(empty_df)
    _, extract, _ = map_spy.call_args.args

    # These pages are synthetic test data.
    texts = [None if n % 7 == 0 else f"{n:010000d}" for n in range(1_000)]
    html = [text and f"<table><td>{text}" for text in texts]
    batches = list(
        extract(iter([pa.record_batch({"page_id": range(1_000), "html": html})]))
    )
    assert max(batch.nbytes for batch in batches) < 2**20
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"page_id": n, "grid": text and [[{"is_header": False, "cell_text": text}]]}
        for n, text in enumerate(texts)
    ]
