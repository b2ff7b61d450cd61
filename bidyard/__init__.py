"""Listing analytics for a used-equipment marketplace, built on PySpark."""

__version__ = "0.1.0"
