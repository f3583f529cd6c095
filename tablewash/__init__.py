"""Profile large tables, discover data-quality rules and clean reversibly, on Apache Spark."""

__version__ = "0.1.0"
