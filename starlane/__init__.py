"""Starlane: a Spark-native warehouse of international travel arrivals.

The library cleans raw arrival records, airport codes, city demographics,
temperatures and code lists, loads them into a star schema (one fact table and
five dimensions), checks the result and answers analytical questions over it.
Every job is a DataFrame plan that runs on a Spark cluster; see ``starlane.jobs``
for the runnable entry points.
"""

__all__ = ["jobs"]
