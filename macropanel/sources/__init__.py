"""Data sources and sinks: input tables, raw API responses, files, databases and the warehouse."""
