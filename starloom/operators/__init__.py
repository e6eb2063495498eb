"""Skew-tolerant DataFrame operators that are independent of any data model."""
