"""Entry points that modify a stored warehouse.

Each job publishes its tables atomically and is safe to rerun after an interruption.
"""
