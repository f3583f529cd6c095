"""Entry points from input paths to a new output folder. Each refuses a folder that already holds data."""
