"""Trigger and rate limit configuration for streaming jobs."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings. The defaults are for live processing."""

    interval_seconds: float = 2
    shard_rate: int | None = 2000
    """Maximum messages per second per shard, or None for no limit."""
    drain: bool = False
    """Whether to process the backlog without pausing between batches and then stop."""

    def __post_init__(self):
        if self.interval_seconds <= 0 or (
            self.shard_rate is not None and self.shard_rate <= 0
        ):
            raise ValueError("the interval and the rate must be positive")

    @property
    def shard_cap(self) -> int | None:
        """Maximum messages per batch per shard."""
        return self.shard_rate and math.ceil(self.shard_rate * self.interval_seconds)

    @property
    def trigger(self) -> dict:
        if self.drain:
            return {"availableNow": True}
        return {
            "processingTime": f"{math.ceil(self.interval_seconds * 1000)} milliseconds"
        }


LIVE = TriggerConfig()
CATCH_UP = TriggerConfig(shard_rate=None, drain=True)
