"""Restartable streaming jobs that process incoming files incrementally and produce the same result as a batch run."""
