"""Plain Python reference implementations of the jobs that can't be expressed in SQL."""

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime
from html.parser import HTMLParser
from operator import itemgetter

import pyarrow.parquet as pq


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@dataclass(frozen=True)
class Record:
    """A non-header record, as parsed by Python's ``csv`` module."""

    source: str | int
    saved_at: datetime
    period: tuple[int, int]
    number: int
    fields: list[str]

    @property
    def fault(self) -> tuple[str, str | None] | None:
        if len(self.fields) < 7:
            return "too_few_fields", None
        if "".join(self.fields[:7]) == "":
            return "all_blank", None
        for text, rank_type in zip(
            self.fields[5:7], ("opening", "closing"), strict=True
        ):
            if text and rank_value(text) is None:
                return f"bad_{rank_type}_rank", text
        return None

    @property
    def values(self) -> tuple:
        return *self.fields[:5], *map(rank_value, self.fields[5:7]), *self.period


def rank_value(text: str) -> float | None:
    if text == "Gender-Neutral":
        return -1.0
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE") else None
    )


def parse_csv_text(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=None), delimiter="#"))


def parse_records(
    text: str, source: str | int, saved_at: datetime, period: tuple
) -> list[Record]:
    return [
        Record(
            source, saved_at, period, record_number, [field.strip() for field in fields]
        )
        for record_number, fields in enumerate(parse_csv_text(text), start=1)
    ][1:]


def read_snapshot_texts(
    data_dir: str,
) -> list[tuple[str, str, datetime, tuple[int, int]]]:
    """Return the text, path, modification time and period of each snapshot file, in load order."""
    files = sorted(
        read_table_rows(data_dir, "snapshot_files"),
        key=itemgetter("modified_at", "path"),
    )
    pattern = re.compile(r"(\d{4})/(?i:round)(\d{1,9})(?!\d)[^/]*\.psv", re.ASCII)
    return [
        (
            f["content"].decode(errors="replace"),
            f["path"],
            f["modified_at"],
            (int(m[1]), int(m[2])),
        )
        for f in files
        if (m := pattern.fullmatch(f["path"]))
    ]


def read_file_records(data_dir: str) -> list[Record]:
    return [
        record
        for file in read_snapshot_texts(data_dir)
        for record in parse_records(*file)
    ]


def read_accepted_records(data_dir: str) -> list[Record]:
    return [record for record in read_file_records(data_dir) if not record.fault]


class _FirstTableParser(HTMLParser):
    """Minimal parser for a page's first table. Assumes every row starts with a ``tr`` tag."""

    def __init__(self) -> None:
        super().__init__()
        self.sections = {"thead": [], "tbody": [], "tfoot": []}
        self.rows = self.sections["tbody"]
        self.tables = self.depth = 0
        self.cell = None

    def handle_starttag(self, tag, attrs) -> None:
        if tag == "table":
            self.tables += self.depth == 0
            self.depth += 1
        self._separate(tag)
        if (self.tables, self.depth) == (1, 1):
            self.rows = self.sections.get(tag, self.rows)
            if tag == "tr":
                self.rows.append([])
            if tag in ("td", "th"):
                self.cell = []
                self.rows[-1].append((tag == "th", self.cell))

    def handle_endtag(self, tag) -> None:
        self._separate(tag)
        if self.depth == 1 and tag in ("td", "th", "tr", "table", *self.sections):
            self.cell = None
            self.rows = self.sections["tbody"] if tag in self.sections else self.rows
        self.depth -= tag == "table"

    def handle_data(self, data) -> None:
        if self.cell is not None and not self.cdata_elem:
            self.cell.append(data)

    def _separate(self, tag: str) -> None:
        if tag in ("br", "div", "p", "table", "td"):
            self.handle_data(" ")


def read_scraped_pages(data_dir: str) -> list[dict]:
    """Return the pages in fetch order, with ``status``, ``grid`` and ``text`` added."""
    pages = sorted(
        read_table_rows(data_dir, "portal_pages"),
        key=itemgetter("fetched_at", "page_id"),
    )
    for page in pages:
        is_http = (page["url"] or "").startswith(("http:", "https:"))
        parser = _FirstTableParser()
        parser.feed(page["html"] or "" if is_http else "")
        rows = [row for section in parser.sections.values() for row in section]
        grid = [
            [(is_header, " ".join("".join(parts).split())) for is_header, parts in row]
            for row in rows
        ]
        text = "".join("#".join(cell for _, cell in row) + "\n" for row in grid)
        error_checks = {
            "refused": not is_http,
            "no_table": not parser.tables,
            "empty": not text.strip(),
        }
        status = next((name for name, failed in error_checks.items() if failed), "ok")
        page.update(status=status, grid=grid, text=text if status == "ok" else None)
    return pages


def group_pages_by_key(data_dir: str) -> dict[tuple, list[dict]]:
    """Group pages by URL, year and round in fetch order, excluding those with status ``refused``."""
    pages_by_key = {}
    for page in read_scraped_pages(data_dir):
        if page["status"] != "refused":
            pages_by_key.setdefault(
                (page["url"], page["year"], page["round"]), []
            ).append(page)
    return pages_by_key
