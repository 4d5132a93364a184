"""Inventory availability on PySpark: from paginated ERP extracts to an available-to-promise mart."""

__version__ = "0.2.0"
