"""Detection parameters in one frozen object.

The defaults are the detector's published settings: a 10-minute window sliding
by one minute, the three bot rules (more than 1000 requests, a whole-number
click-to-view ratio above 5, more than 5 distinct categories), a 600 s
blocklist TTL, a 20 s trigger, and the request-rate rule of more than 20
requests in 10 seconds.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectionConfig:
    # sliding profile window, in seconds
    window_seconds: int = 600
    slide_seconds: int = 60
    # bot rules
    max_requests: int = 1000
    max_ratio: int = 5
    max_categories: int = 5
    # blocklist time to live, in seconds
    ttl_seconds: int = 600
    # request-rate rule: more than rate_limit requests in rate_seconds
    rate_limit: int = 20
    rate_seconds: int = 10
    # streaming
    trigger_interval: str = "20 seconds"
    watermark_delay: str | None = "10 minutes"


DEFAULT = DetectionConfig()
