"""The folder with the vocabulary files."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]
