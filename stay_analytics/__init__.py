"""Spark analytics for short-term rental listings and their guest reviews.

The library is organised by what each part does:

- ``functions``: column expressions shared by many jobs (price parsing,
  price bands, blank-comment tests, sentiment scoring, day arithmetic).
- ``sources``: readers for the listings and reviews tables and the
  ingestion of raw CSV exports into typed tables.
- ``operators``: ``DataFrame -> DataFrame`` analytics. They never collect,
  cache or create a session; Catalyst sees one lazy plan per job.
- ``plans``: runnable jobs that read the tables under a base folder and
  apply the operators, the SQL form of the comment-length ranking and the
  report refresh that writes every result.
- ``streaming``: Structured Streaming jobs that keep running results as
  review captures and listing snapshots arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
