"""Batch jobs over the feed, each with a DataFrame-level function and a (spark, folder) wrapper."""
