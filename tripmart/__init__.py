"""A bus-trip lakehouse on PySpark: raw CSV files to a star schema, with audits and reports."""

__version__ = "0.1.0"
