"""Thresholds and defaults shared by the scoring, reporting and drift jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Latency histogram bounds in seconds (the Prometheus client defaults),
# ending with +infinity.
LATENCY_BUCKETS = (
    0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
    float("inf"),
)


@dataclass(frozen=True)
class RiskConfig:
    """Decision thresholds; the defaults are the production values."""

    fraud_threshold: float = 0.5          # model_flag: p > threshold
    high_risk_threshold: float = 0.8      # risk_level HIGH: p > this or the rule
    rule_min_amount: float = 200000.0     # rule: amount strictly above this
    badge_high: float = 0.7               # alert badge HIGH: p >= this
    badge_medium: float = 0.3             # alert badge MED: p >= this
    index_moderate: float = 0.3           # risk band MODERATE from this mean p
    index_high: float = 0.7               # risk band HIGH from this mean p
    window_size: str = "5 minutes"
    watermark_delay: str = "10 minutes"
    histogram_bins: int = 50
    sample_seed: int = 42


DEFAULT_CONFIG = RiskConfig()
