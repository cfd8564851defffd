from __future__ import annotations

import pytest

from casemart.llm import parcels, shards, substring_dedup


@pytest.fixture
def tiny_shards(monkeypatch):
    """Simulate a large corpus by lowering size limits to force many shards, buckets and passes."""
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_WAVE", 1)
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_BUCKET", 5000)
    monkeypatch.setattr(shards, "SLICE_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "REQUESTS_PER_TASK", 200)


@pytest.fixture(params=["few shards", "many shards"])
def any_shards(request):
    if request.param == "many shards":
        request.getfixturevalue("tiny_shards")
