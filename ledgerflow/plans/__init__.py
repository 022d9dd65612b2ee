"""Composed plans: one refresh of the whole portfolio and the jobs built on it."""
