"""Counting and lookup analytics on tables and streams, built on Spark.

Running counts of matching events, word counts that other jobs can query,
keyed lookups and exact two-hop reach over a follower graph, each answered
for whole tables or streams of requests at once.
"""

__version__ = "0.1.0"
