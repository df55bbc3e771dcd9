"""The queries, as functions from DataFrames to a DataFrame."""
