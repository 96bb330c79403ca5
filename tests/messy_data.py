"""Generate small input tables with frequent ties, gaps, nulls and malformed text.

All names, URLs and malformed records are synthetic test data.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rankcast.sources.tables import INPUT_SCHEMAS

HEADER = (
    "Institute#Academic Program Name#Quota#Seat Type#Gender#Opening Rank#Closing Rank"
)

COLLEGES = [
    *[
        f"National Institute of Technology {place}"
        for place in ("Aa", "Ab", "Cde", "Fgh", "Ijk")
    ],
    *[f"NATIONAL INSTITUTE OF TECHNOLOGY, {place}" for place in ("Aa.", "Lmn", "Opq")],
    "Indian Institute of Information Technology Rst",
    "National Institute of Technology and Indian Institute of Information Technology",
    "INDIAN INSTITUTE OF TECHNOLOGY Uvw",
    ' Polytechnic "North",\nhill side\r\n ',
    "École \\ Technique",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} College",
    "\N{MATHEMATICAL BOLD CAPITAL A} College",
    "",
]
PROGRAMS = ["Civil", "civil", 'C# "Craft", 4 Years', "", "nan", "Never Offered"]
SEGMENTS = [
    ("AI", "OPEN", "Gender-Neutral"),
    ("OS", "OPEN", "Gender-Neutral"),
    ("HS", "OPEN", "Gender-Neutral"),
    ("ai", "", "Women-only"),
]
INSTITUTES = [*COLLEGES[:2], "New", ""]

# The last college id and the last two program ids are orphan keys with no dimension row.
COLLEGE_IDS = range(1, len(COLLEGES) + 2)
PROGRAM_IDS = (1, 2, 3, 4, 5, 8, 9)

HEADERS = [HEADER, "\N{BOM}" + HEADER, '"Inst.#X"#Seat-Type# Op. RANK#####Z', ""]
EDGE_CASE_RANKS = [
    "",
    *"+812 81.2E1 .5 7. 812P 812D 1,812 NaN 1e999 1_0 ٣ Gender-Neutral".split(),
]

_START_TIME = datetime(2023, 6, 28, 22, 45, tzinfo=UTC)


def write_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table to ``output_dir`` as Parquet."""
    rng = Random(seed)
    tables = {
        "colleges": enumerate(COLLEGES, start=1),
        "academic_programs": enumerate(PROGRAMS, start=1),
        "rankings": _assign_ids(rng, _generate_facts(rng, COLLEGE_IDS, PROGRAM_IDS)),
        "cutoffs": _assign_ids(
            rng, _generate_facts(rng, INSTITUTES, ["Civil", "Mining"])
        ),
        "snapshot_files": _generate_files(rng),
        "portal_pages": _generate_pages(rng),
        "trend_requests": _add_duplicates(rng, _generate_trend_requests(rng)),
        "forecast_requests": _add_duplicates(rng, _generate_forecast_requests(rng)),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(INPUT_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _rank(rng: Random, base_rank: int) -> float | None:
    typical_rank = base_rank + 2_500.0 * rng.randint(-2, 2)
    return rng.choice(
        [typical_rank] * 12
        + [None, None, 0.0, -1.0, typical_rank * 10, typical_rank + 0.5]
    )


def _sample(rng: Random, values, fraction: float) -> list:
    return [value for value in values if rng.random() < fraction]


def _generate_facts(rng: Random, colleges, programs) -> Iterator[tuple]:
    for college, program in _sample(rng, itertools.product(colleges, programs), 0.8):
        base_rank = rng.choice([7_500, 20_000, 20_000, 40_000])
        is_closing_rank_null = rng.random() < 0.06
        latest_year_only = college == 3 or program == 5
        for year in (
            [2024] if latest_year_only else _sample(rng, range(2020, 2025), 0.85)
        ):
            for round_number in _sample(rng, range(1, 4), 0.8):
                for segment in rng.choices(SEGMENTS, [6, 2, 2, 1], k=rng.randint(1, 3)):
                    ranks = _rank(rng, 5_000), (
                        None if is_closing_rank_null else _rank(rng, base_rank)
                    )
                    yield college, program, *segment, *ranks, year, round_number


def _assign_ids(rng: Random, rows: Iterator[tuple]) -> list[tuple]:
    rows = list(rows)
    ids = rng.sample(range(1, 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _add_duplicates(rng: Random, rows: Iterator[tuple]) -> list[tuple]:
    return [row for row in rows for _ in range(rng.choice([1, 1, 2, 4]))]


def _random_record(rng: Random) -> list[str]:
    def random_rank_field() -> str:
        return rng.choice([str(rng.randint(1, 8) * 2_500)] * 40 + EDGE_CASE_RANKS)

    college = rng.choice([*INSTITUTES, COLLEGES[10], COLLEGES[12]])
    program = rng.choice(["Civil", "Civil", "Mining", "Optics & <Light>", "C# Craft"])
    return [
        college,
        program,
        *rng.choice(SEGMENTS),
        random_rank_field(),
        random_rank_field(),
    ]


def _random_line(rng: Random) -> str:
    fields = _random_record(rng)
    field_index = rng.randrange(len(fields))
    edge_case_formats = [
        '"{}"',
        '"{}#\n""x"""',
        '"{}"tail"',
        ' "{}"',
        "\t{}\xa0",
        '{}"',
        "{}#extra",
        "{}\0",
    ]
    fields[field_index] = rng.choice(["{}"] * 12 + edge_case_formats).format(
        fields[field_index]
    )
    invalid_lines = ["", " ", "######", HEADER, "#".join(fields[:6])]
    return rng.choice(["#".join(fields)] * 15 + invalid_lines)


def _generate_files(rng: Random) -> Iterator[tuple]:
    names = [
        "round1.psv",
        "ROUND01-b.psv",
        "round2 (re:vised) 5%20+[x].psv",
        "Round3é.psv",
    ]
    paths = [f"{year}/{name}" for year in range(2021, 2025) for name in names]
    paths += [
        "round1.psv",
        "20245/round1.psv",
        "2024/a=b/round1.psv",
        "2024/round1.PSV",
    ]
    paths += [
        "2024/round_1.psv",
        "2024/round1234567890.psv",
        "٢٠٢٤/round1.psv",
        "0999/round0.psv",
    ]
    for path in paths:
        lines = [rng.choice(HEADERS), *[_random_line(rng) for _ in range(40)]]
        text = "\n".join(lines) + rng.choice(
            ["\n", "", "\n\n", '\n"never#closed\nx#y\n']
        )
        content = text.replace("\n", rng.choice(["\n", "\r\n", "\r"])).encode()
        saved_at = _START_TIME + timedelta(days=rng.choice([-400, 0, 0, 30]))
        yield path, saved_at, content.replace(b"Mining", b"Min\xe2\x82ing\xff", 1)
    yield "2020/round1.psv", _START_TIME, b""
    yield "2020/round2.psv", _START_TIME, HEADER.encode()
    yield "2020/round3.psv", _START_TIME, f"{HEADER}\n######\n".encode()


def _generate_pages(rng: Random) -> Iterator[tuple]:
    urls = [
        "https://ranks.example/a",
        "http://ranks.example/b",
        "https://ranks.example/c",
    ]
    records = [_random_record(rng) for _ in range(8)] + [["", ""], ['"open', "x"]]
    invalid_pages = [
        None,
        "",
        "<!-- <table> -->",
        "<table></table>",
        "<table><tr><td>&nbsp;<tr></table>",
    ]
    for page_id in range(1, 70):
        rows = [HEADER.split("#"), *rng.choices(records, k=rng.choice([1, 1, 2, 9]))]
        cells = ["".join(f"<td>{escape(cell)}" for cell in row) for row in rows]
        html = f"<p>{page_id}<table><tr>{'<tr>'.join(cells)}</table>"
        url = rng.choice([*urls * 4, None, "file:///a", "HTTP://ranks.example/a"])
        fetched_at = _START_TIME + timedelta(hours=rng.randint(0, 3))
        round_number = rng.randint(1, 2)
        yield page_id, url, 2024, round_number, fetched_at, rng.choice(
            [html] * 14 + invalid_pages
        )
    yield 70, "https://ranks.example/down", 2024, 1, _START_TIME, None


def _generate_trend_requests(rng: Random) -> Iterator[tuple]:
    for request_id in range(400):
        yield (
            request_id,
            _START_TIME
            + timedelta(minutes=rng.randint(0, 200), days=rng.choice([0, 0, 9])),
            rng.choice(["NIT"] * 6 + ["IIIT", "GFTI", "GFTI", "nit", " NIT", None]),
            rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 0, -1, None]),
            rng.choice([1_250 * rng.randint(1, 36)] * 9 + [0, -5, None, 2**31 - 1]),
            rng.random() < 0.1,
        )


def _generate_forecast_requests(rng: Random) -> Iterator[tuple]:
    for request_id in range(200):
        yield (
            request_id,
            _START_TIME + timedelta(hours=rng.randint(0, 300)),
            rng.choice([*COLLEGES, COLLEGES[0].lower(), None]),
            rng.choice([*PROGRAMS, None]),
            rng.choice([2025] * 6 + [2026, None]),
            rng.choice([6] * 6 + [1, None]),
        )
