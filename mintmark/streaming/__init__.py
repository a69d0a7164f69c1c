"""Structured Streaming jobs that keep tables consistent despite late, duplicate or out-of-order records."""
