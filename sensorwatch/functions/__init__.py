"""Column expressions shared by the batch and streaming jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""
