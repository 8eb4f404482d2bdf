"""Fixture for locating the tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
