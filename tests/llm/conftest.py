from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import write_corpus
from tickerloom.llm.queries import load_production_vocabulary
from tickerloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(str(vocabulary.path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def make_corpus(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a corpus from rows by table name. Omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
