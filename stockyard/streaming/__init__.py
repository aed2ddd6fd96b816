"""Structured Streaming jobs over arriving bars and export files."""
