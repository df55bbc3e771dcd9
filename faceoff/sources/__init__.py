"""Readers for stored tables and landed raw files, input coverage and parameterized SQL."""
