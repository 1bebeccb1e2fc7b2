"""Data sources and sinks: input tables, landed files and the published warehouse."""
