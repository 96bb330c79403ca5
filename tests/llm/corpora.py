"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row rest key node block lane rank draw count host hash _fields _class a.b".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"new{rng.randrange(50)}"])
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build null, empty, blank, non-ASCII and very long texts, plus null IDs and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    texts = [None, "", " \t\r\n\v\f", "one", "ONE\n", "12 34", "é É \x1c😀 \x00 ▁x"]
    texts += [random_text(rng, 40_000), "x" * 30_000, "la " * 3000]
    duplicates = [
        (900, duplicate_text),
        (900, duplicate_text),
        (901, random_text(rng, 50)),
        (901, random_text(rng, 50)),
    ]
    return [
        *enumerate(texts, 800),
        *duplicates,
        (None, random_text(rng, 45)),
        (None, None),
    ]


def read_sample_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_documents_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def make_docs_df(
    spark: SparkSession, docs: Sequence[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the string columns in ``extra_cols``."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *extra_cols), pa.string())
    )
    rows = [dict(zip(schema.names, doc, strict=True)) for doc in docs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def add_conflicting_columns(docs_df: DataFrame, *output_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and an operator's ``output_cols``, each set to its own name."""
    return docs_df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
