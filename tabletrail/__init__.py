"""Clickstream and order analytics for a QR-code restaurant ordering site, on Spark.

The library turns nested web-analytics exports and order/session dumps into a labelled
event fact table and computes behaviour analyses on it (funnels, engagement rankings,
cohort tests, retention, profiles). Every operator takes and returns lazy DataFrames.

Layout:

* ``functions`` -- Column expressions (parameter lookup, page names, click rules, statistics).
* ``operators`` -- DataFrame -> DataFrame operators, grouped by subject.
* ``sources``   -- readers and writers for landed files, dumps and catalog tables.
* ``plans``     -- the multi-stage fact build and the analysis preparation.
* ``streaming`` -- incremental ingestion and streaming aggregates.
* ``jobs``      -- one function per named job, reading the tables from a folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
