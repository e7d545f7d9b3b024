"""Warehouse table definitions, organized by layer. Importing this package registers all tables."""

from plumbline.plans import audits, marts, metrics, staging
from plumbline.plans.warehouse import Warehouse

__all__ = ["Warehouse", "audits", "marts", "metrics", "staging"]
