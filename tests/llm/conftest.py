"""Shared fixtures for the LLM corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from riskframe.llm import steps
from riskframe.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR


@pytest.fixture
def no_broadcasts(monkeypatch, many_partitions):
    """Disable broadcast joins so that every lookup takes the code path used for large tables."""
    monkeypatch.setattr(steps, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def library_tokenizer():
    return lambda name: Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )
