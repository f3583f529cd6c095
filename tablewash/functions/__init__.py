"""Spark SQL expression builders. They use built-in functions only, so rows never leave the JVM."""
