"""courtline: Spark jobs for a tennis match-event feed.

Readers and writers live in :mod:`courtline.sources`, column functions in
:mod:`courtline.functions`, skew-safe ordered operators and encodings in
:mod:`courtline.operators`, batch jobs in :mod:`courtline.plans` and stream
jobs in :mod:`courtline.streaming`.
"""
