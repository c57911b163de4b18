"""Whole jobs: read the landing tables from a folder and return a result table."""
