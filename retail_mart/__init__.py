"""A PySpark marketplace data warehouse that builds a star schema and reports from CSV exports."""

__version__ = "0.1.0"
