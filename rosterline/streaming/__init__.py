"""Structured Streaming jobs over the landing log and staged people rows."""
