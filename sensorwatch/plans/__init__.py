"""Runnable jobs over a landing folder.

Each job takes a ``SparkSession`` and the folder holding the landed topic
tables and returns its result as a DataFrame.  Jobs that write tables or run
streams do so below the session's shared checkpoint folder and return what
they wrote, read back.

Beside most jobs sits a DuckDB SQL statement over the same tables (registered
as views under their table names) stating what the job returns; the tests run
both and compare.
"""
