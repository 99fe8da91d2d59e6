"""Warehouse jobs over a folder of raw tables, and SQL statements of their results."""
