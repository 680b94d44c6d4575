"""Spark-native analytics for local-business review data.

Recommends popular open businesses near a user, ranks categories per city,
summarizes reviews per business and engagement per user, and keeps the
results in keyed tables.  Every operator is a DataFrame transformation made
of Spark's built-in expressions.
"""

__version__ = "0.1.0"
