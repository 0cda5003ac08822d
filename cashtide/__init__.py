"""Payout forecasting and cash planning on Spark."""

__version__ = "0.1.0"
