"""Retention, churn, billing and risk analytics for subscription businesses on PySpark."""

from ritornello.params import (
    BillingRules,
    ForestSettings,
    RiskLabels,
    RiskRules,
    Segment,
)
from ritornello.session import build_session
from ritornello.sources.tables import Tables, load_tables

__all__ = [
    "BillingRules",
    "ForestSettings",
    "RiskLabels",
    "RiskRules",
    "Segment",
    "Tables",
    "build_session",
    "load_tables",
]
