"""Duplicate customer detection and machine learning on warehouse data."""
