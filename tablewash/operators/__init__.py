"""Operators take DataFrames and return DataFrames or small results, independent of paths and table names."""
