"""Folder of the public tokenizer files, which TOKENIZER_DIR names."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return path
