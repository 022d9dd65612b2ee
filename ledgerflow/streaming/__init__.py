"""Streaming jobs that keep results current as new book rows arrive."""
