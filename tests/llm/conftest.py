"""Shared fixtures for the corpus tests."""

import os
import random

import pytest
import tiktoken

from portcullis.llm.queries import default_vocabulary


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture(scope="session")
def small_dir(shop_dir):
    """Return the directory containing the smallest sample tables."""
    return os.path.join(os.path.dirname(shop_dir), "sf0.001")


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    """Return a reference encoder backed by tiktoken."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
