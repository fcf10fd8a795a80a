"""Whole jobs: ready-made reports, the store load and the full refresh."""
