"""Readers and writers for tables, rule files and reports. Existing paths are never overwritten or deleted."""
