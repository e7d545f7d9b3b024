"""Run parameters and alert thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date, timedelta
from decimal import Decimal
from typing import TypeVar

from plumbline.functions import Sql
from plumbline.functions.dates import date_literal

Settings = TypeVar("Settings")
_PARSERS_BY_TYPE = {"date": date.fromisoformat, "Decimal": Decimal, "int": int}


@dataclass(frozen=True)
class RunParams:
    """Warehouse build parameters. Values are inlined as literals to allow constant folding and predicate pushdown."""

    as_of: date = date(2026, 9, 30)
    billing_threshold: Decimal = Decimal("0.02")
    cluster_incidents: int = 5
    cluster_days: int = 90
    calendar_start: date = date(2024, 10, 1)
    calendar_end: date = date(2028, 12, 31)

    @property
    def today(self) -> Sql:
        """The as-of date as a SQL literal."""
        return date_literal(self.as_of)

    def at_quarter_end(self, quarter_offset: int) -> RunParams:
        """Return a copy with `as_of` moved to the last day of the quarter `quarter_offset` quarters away."""
        year, quarter = divmod(
            self.as_of.year * 4 + (self.as_of.month - 1) // 3 + quarter_offset + 1, 4
        )
        return replace(self, as_of=date(year, quarter * 3 + 1, 1) - timedelta(days=1))

    def to_text(self) -> dict[str, str]:
        """Serialize the parameters to strings so they can be recorded with a build."""
        return {field.name: str(getattr(self, field.name)) for field in fields(self)}

    @classmethod
    def from_text(cls, values: dict[str, str]) -> RunParams:
        """Deserialize parameters from the output of `to_text`."""
        return apply_overrides(cls(), values)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds at which the weekly report flags a job or a supplier."""

    margin_fade_pts: Decimal = Decimal("2.0")
    pending_share_of_contract: Decimal = Decimal("0.10")
    pending_age_days: int = 90
    billing_share_of_contract: Decimal = Decimal("0.05")
    overdue_receivables: int = 500_000
    schedule_slip_days: int = 30
    overdue_rfis: int = 3
    overdue_order_lines: int = 2
    chronic_vendor_deliveries: int = 10
    chronic_vendor_on_time_rate: Decimal = Decimal("0.50")
    late_vendor_deliveries: int = 4
    late_vendor_days: int = 15


def apply_overrides(defaults: Settings, overrides: Mapping[str, str]) -> Settings:
    """Return a copy of `defaults` with `overrides` applied, parsing each string to its field's type."""
    overridden_fields = (field for field in fields(defaults) if field.name in overrides)
    return replace(
        defaults,
        **{
            field.name: _PARSERS_BY_TYPE[field.type](overrides[field.name])
            for field in overridden_fields
        },
    )


DEFAULT_PARAMS = RunParams()
DEFAULT_THRESHOLDS = AlertThresholds()
