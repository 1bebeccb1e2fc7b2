"""Loads for the sales fact table and the full star schema."""
