import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def documents(sample_folder) -> list[dict]:
    """Return the sample documents plus edge-case texts and one very long text. Added rows have null metadata."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        generate_text(random.Random(0), 400_000),
    ]
    edge_cases = [
        {"doc_id": -1 - n, "text": text, "lang": None, "source": None}
        for n, text in enumerate(texts)
    ]
    return read_table_rows(sample_folder, "documents") + edge_cases


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory, sample_folder, documents) -> str:
    other_tables = {
        name: read_table_rows(sample_folder, name)
        for name in ("labels", "pages", "embeddings")
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, **other_tables
    )
