"""Reusable check templates, defined in YAML in terms of column roles and bound to a table's columns at runtime."""
