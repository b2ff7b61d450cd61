"""Fixtures for the public tokenizer files used in tests."""

import os

import pytest

from bidyard.llm.tokenizing import TOKENIZER_DIR, default_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    """Return the default tokenizer, which drops whitespace."""
    return default_tokenizer()


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_tokenizer(request):
    """Parametrize a test over a tokenizer that drops whitespace and one that encodes it."""
    return os.path.join(os.environ[TOKENIZER_DIR], request.param)
