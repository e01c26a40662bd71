"""Household transaction analytics on Spark: ledger loads, budget reports and category prediction."""

__version__ = "0.1.0"
