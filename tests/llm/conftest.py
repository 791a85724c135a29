from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import write_corpus
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def sample_documents(sample: Tables) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample.folder}/documents.parquet").to_pylist()
    }


@pytest.fixture
def corpus(spark, tmp_path: Path):
    """Return a factory that writes rows as corpus tables and returns their directory. Omitted tables are empty."""
    return lambda **rows: write_corpus(tmp_path, **rows)
