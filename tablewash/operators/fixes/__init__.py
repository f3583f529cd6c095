"""Standalone fixes for use outside a rule set. They do not add or drop rows unless documented otherwise."""
