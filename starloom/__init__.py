"""Starloom: load raw retail and web-shop extracts into dimensional warehouses with Spark."""

__version__ = "0.1.0"
