"""Declarative rule definitions and their translation into Spark expressions."""
