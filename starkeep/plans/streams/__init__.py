"""Streaming loads that replay the staged batches, with a query restart partway through."""
