"""Exact and approximate reports on the star schema and its dimension histories."""
