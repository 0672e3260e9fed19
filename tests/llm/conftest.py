import pytest

from reelkin.llm import bloom_lm, linking, model_shards, substring_dedup, toxicity
from reelkin.operators import joins


@pytest.fixture
def shrink_limits(monkeypatch):
    """Return a function that lowers limits so small inputs hit the hot-key and large-model paths."""

    def lower_limits() -> None:
        monkeypatch.setattr(bloom_lm, "PENDING_COUNTS", 50)
        monkeypatch.setattr(joins, "HOT_ROWS", 3)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 40)
        monkeypatch.setattr(linking, "BLOCK_ITEMS", 6)
        monkeypatch.setattr(model_shards, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(substring_dedup, "PART_RUNS", 3)
        monkeypatch.setattr(toxicity, "SHARD_ENTRIES", 100)

    return lower_limits


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request, shrink_limits):
    if request.param == "tiny limits":
        shrink_limits()
