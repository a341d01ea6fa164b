"""Data sources and sinks: tables, files, services and shared storage."""
