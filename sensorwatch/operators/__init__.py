"""DataFrame-to-DataFrame operators.

Each operator takes and returns DataFrames and does no I/O, so it applies to
landed tables and to streaming DataFrames alike.
"""
