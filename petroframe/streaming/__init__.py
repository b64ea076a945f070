"""Structured Streaming jobs over arriving daily reports."""
