"""Derived daily time series on Spark.

A catalog defines calculated series ("calc tags") in terms of other tags.
Readings are reduced to one value per tag and day (the day's peak), the
operands of each calculation are aligned on the days where any of them
reports, and the result is computed with one of seven n-ary operations or
a free-form arithmetic formula.  Every step is a DataFrame transformation
built from Spark's own expressions, so Catalyst plans it and the work is
partitioned across the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
