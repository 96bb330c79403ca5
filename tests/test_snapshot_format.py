"""Tests that record and field parsing matches Python's CSV reader. All data is synthetic."""

from datetime import UTC, datetime
from itertools import product
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions import delimited
from rankcast.schemas import SNAPSHOT_FILES, STRING, schema
from rankcast.sources.file_tree import read_files, write_files
from rankcast.sources.tables import create_local_df
from tests.brute_force import rank_value
from tests.compare import assert_same_rows

SAVED_AT = datetime(2024, 7, 1, tzinfo=UTC)


def make_snapshot_files_df(spark, contents: list[bytes]) -> DataFrame:
    rows = [
        (f"2024/round{n}.psv", SAVED_AT, content) for n, content in enumerate(contents)
    ]
    return create_local_df(spark, rows, SNAPSHOT_FILES)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_parse_rank_accepts_only_finite_decimals_and_known_label(spark):
    texts = generate_all_strings("1.eE+-df_", 4) + [
        "Gender-Neutral",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "٣",
    ]
    parsed_df = create_local_df(spark, zip(texts), schema(text=STRING)).withColumn(
        "rank", delimited.parse_rank(F.col("text"))
    )
    assert_same_rows(parsed_df, [(text, rank_value(text)) for text in texts])


def test_file_round_trip_preserves_path_mtime_and_content(spark, tmp_path):
    files_df = make_snapshot_files_df(spark, [b"\xff\x00", b"text"])
    write_files(files_df, str(tmp_path))
    assert_same_rows(read_files(spark, str(tmp_path)).drop("size"), files_df)


def test_write_files_is_idempotent_and_never_overwrites(spark, tmp_path):
    for _ in range(2):
        write_files(make_snapshot_files_df(spark, [b"first"]), str(tmp_path))
    with pytest.raises(PythonException, match="exists with other content"):
        write_files(make_snapshot_files_df(spark, [b"second"]), str(tmp_path))
    assert (tmp_path / "2024" / "round0.psv").read_bytes() == b"first"


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_df(
        spark, [("../escaped.psv", SAVED_AT, b"x")], SNAPSHOT_FILES
    )
    with pytest.raises(PythonException, match="path leaves the tree"):
        write_files(files_df, str(tmp_path / "tree"))
    assert not (tmp_path / "escaped.psv").exists()
