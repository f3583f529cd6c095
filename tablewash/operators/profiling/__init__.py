"""Data profiling: summary statistics, distributions, frequencies, types, relationships and outliers."""
