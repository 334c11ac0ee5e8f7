"""basketflow: clickstream analytics and product recommendations on Spark.

The package reads a shop's landed message topics (clicks, product changes,
promotion rules) and its catalog feed, validates and deduplicates them, and
computes sessions, popularity, affinity, promotion matches and ranked
recommendations, in batch and with Structured Streaming.

Layout:
  sources/    readers for the topic tables, the catalog feed and record sinks
  functions/  column expressions: payload decoding, times, weights, text
  operators/  DataFrame -> DataFrame building blocks
  plans/      runnable jobs: read inputs, compose operators, write outputs
  streaming/  Structured Streaming versions of the landing and state jobs
"""

__version__ = "0.1.0"
