"""Readers and writers: the raw tables, the CSV export and the report sinks."""
