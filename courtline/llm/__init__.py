"""Preparing text corpora for language-model training.

Each module is one operator with a DataFrame-level function and a
``*_job(spark, folder)`` wrapper that reads the stored tables. The operators
read whole tables and whole texts. A null text counts as an empty one, a null
identifier is an identifier of its own, and only the columns an operator names
are read, so further columns can have any names.
"""
