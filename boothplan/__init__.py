"""Targets and monthly plans for sales events at retail facilities, computed with Apache Spark."""

__version__ = "0.1.0"
