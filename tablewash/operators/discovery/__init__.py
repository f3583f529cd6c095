"""Rule discovery and scoring. This package never accepts rules or modifies data."""
