"""Structured Streaming jobs over arriving flow files and trace records."""
