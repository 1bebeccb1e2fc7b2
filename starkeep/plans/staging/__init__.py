"""Plans that ingest files into staging tables and preview staged batches before loading."""
