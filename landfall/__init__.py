"""Landfall: a PySpark data lake of traveller arrivals, with ETL, quality checks and reports."""

__version__ = "0.1.0"
