"""Shared fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankcast.functions import joins
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest sample's documents plus the edge-case documents."""
    output_dir = tmp_path_factory.mktemp("odd")
    ids, texts = zip(
        *corpora.read_sample_docs(small_dir),
        *corpora.make_edge_case_docs(),
        strict=True
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), output_dir / "documents.parquet"
    )
    return str(output_dir)


@pytest.fixture
def nothing_is_small(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the join helpers' size checks to treat every table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
