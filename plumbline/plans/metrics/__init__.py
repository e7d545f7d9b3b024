"""The metrics layer: a single definition for each business metric.

Metrics aggregate staged rows by natural key and join only the aggregates. They bypass the mart's surrogate
keys, which avoids an extra shuffle per fact table and means the reconciliation checks between the two layers
compare independently derived results.
"""

from plumbline.plans.metrics import (
    cash,
    curves,
    equipment,
    field,
    finance,
    portfolio,
    procurement,
    safety,
    sales,
    subcontracts,
)

__all__ = [
    "cash",
    "curves",
    "equipment",
    "field",
    "finance",
    "portfolio",
    "procurement",
    "safety",
    "sales",
    "subcontracts",
]
