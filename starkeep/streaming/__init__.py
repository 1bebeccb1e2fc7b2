"""Continuous loads on Structured Streaming.

All streaming state lives in the committed tables. Nothing is kept in executor memory between
micro-batches and there is no watermark, so late rows are never dropped.
"""
