"""Data sources and sinks: text files, catalog tables and tables that support merges."""
