"""Shared fixtures for the corpus tests."""

import pytest

from moodmarket.llm import frames


@pytest.fixture
def many_groups(monkeypatch):
    """Lower the broadcast limit to simulate a large corpus with too many groups to broadcast them all."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_GROUPS", 2)
