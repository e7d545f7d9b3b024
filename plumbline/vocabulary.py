"""Canonical labels from the source systems, after normalization."""

# Sales stages in funnel order, keyed by the prefix that identifies each in free text.
STAGE_BY_PREFIX = {
    "lead": "Lead",
    "qual": "Qualified",
    "prop": "Proposal",
    "neg": "Negotiation",
    "won": "Won",
    "lost": "Lost",
}
STAGES = tuple(STAGE_BY_PREFIX.values())
OPEN_STAGES = ("Lead", "Qualified", "Proposal", "Negotiation")

BUSINESS_UNITS = ("Building", "Heavy Civil", "Manufacturing")
PROJECT_STATUSES = ("Active", "Completed")
CHANGE_ORDER_STATUSES = ("Approved", "Pending", "Rejected")
OPEN_ORDER_STATUSES = ("Ordered", "Shipped", "Partially Received")
INCIDENT_TYPES = ("Near Miss", "First Aid", "Recordable", "Lost Time")

# Sensitive columns that must not be exposed downstream of the staging layer.
CONFIDENTIAL_COLUMNS = ("hourly_rate", "email")
