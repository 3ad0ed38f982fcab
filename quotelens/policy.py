"""Thresholds, labels and versions shared by every job.

The defaults are the governance policy the quoting workflow runs under; pass another
``Policy`` to any job to try different thresholds without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # A margin below target minus this tolerance is a violation.
    margin_tolerance: float = 0.000001
    # Margins within this band above target are reported as "At Target".
    at_target_band: float = 0.02
    # Creator login of the automated quoting service.
    automated_creator: str = "AI_Autonomous_Ops"
    # Version label stamped on every RFQ calculation.
    calculation_version: str = "phase2-calculation-v1"
    # Inclusive request bounds of the RFQ decision ladder.
    quantity_min: int = 1
    quantity_max: int = 100_000
    surcharge_min: float = -0.05
    surcharge_max: float = 0.15
    discount_min: float = 0.0
    discount_max: float = 0.30
    # Quantity from which a request needs high-quantity review.
    high_quantity: int = 501
    # Hours a reviewer has to decide on a queued quote.
    approval_window_hours: int = 24
    # Bounded drafting loop: attempts, per-call and whole-loop time limits.
    max_attempts: int = 3
    call_timeout_ms: int = 60_000
    loop_timeout_ms: int = 180_000
    # Data classes that may be sent to the drafting model.
    allowed_data_classes: tuple[str, ...] = ("L0", "L1")


DEFAULT_POLICY = Policy()
