import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lanecast.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(vocabularies):
    """Provide a reference encoder that returns the `tokenizers` library's token IDs for a whole text."""
    tokenizer = Tokenizer.from_file(str(vocabularies / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
