"""Validated job metrics from a building contractor's raw ERP and CRM exports, built on Apache Spark."""

from plumbline.params import AlertThresholds, RunParams
from plumbline.plans import Warehouse
from plumbline.session import start_session

__all__ = ["AlertThresholds", "RunParams", "Warehouse", "start_session"]
