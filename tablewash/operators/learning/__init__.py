"""Lightweight models trained on full tables.

Each model is fitted from sufficient statistics that Spark aggregates in a few passes, and is applied as a column
expression. The driver only processes a matrix or a table of counts whose size does not grow with the data.
"""
