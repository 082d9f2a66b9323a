"""Typed readers for CSV and JSON-lines input, and the exports."""
