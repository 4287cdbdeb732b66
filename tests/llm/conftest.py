"""Shared fixtures for the text operator tests."""

import re

import pytest
import tiktoken

from shelfcast.llm import frames
from shelfcast.llm.jobs import VOCABULARY_FILE
from shelfcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_encoding(vocabulary):
    """Build a reference tiktoken encoding from the same vocabulary."""
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def plan_has(capsys):
    """Return a function that checks whether a DataFrame's physical plan matches a regex."""

    def matches_plan(df, pattern: str) -> bool:
        df.explain()
        return re.search(pattern, capsys.readouterr().out) is not None

    return matches_plan
