"""Sinks, catalog registration and end-to-end jobs."""
