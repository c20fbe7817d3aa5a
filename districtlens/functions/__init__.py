"""Column-level building blocks: text, numbers, dates, null-strict aggregates and planar geometry.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""
