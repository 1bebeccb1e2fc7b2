"""Constraint checks and audits."""
