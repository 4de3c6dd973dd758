"""Retail sales preparation, analysis and demand forecasting on Apache Spark."""

from shelfcast.months import Month
from shelfcast.scope import Scope

__all__ = ["Month", "Scope"]
