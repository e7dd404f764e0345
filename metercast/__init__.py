"""Spark jobs for half-hourly energy forecasting across a fleet of meters."""

__version__ = "0.1.0"
