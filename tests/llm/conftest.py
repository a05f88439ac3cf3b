"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import pytest
from tokenizers import Tokenizer

from lotledger.llm.jobs import WORD_TOKENIZER
from lotledger.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer):
    """Return a function that encodes a whole text into reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(word_tokenizer))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_corpus(test_data) -> str:
    return str(test_data / "sf0.001")
