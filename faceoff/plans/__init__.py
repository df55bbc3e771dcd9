"""Keyed table storage and the load jobs that write it."""
