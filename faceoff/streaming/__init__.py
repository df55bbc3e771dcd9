"""Structured Streaming forms of the loads, the odds reductions and the rolling form."""
