"""glowcast: Spark-native analytics for skincare catalogs, reviews and search interest.

Every public operator is a function from DataFrames to a DataFrame, so a
caller composes them lazily and Catalyst optimizes the whole plan. The
sub-packages are:

* ``functions`` -- column expressions (ingredient keys, keyword text, rounding).
* ``sources``   -- typed readers for the raw tables and the writers (sinks).
* ``operators`` -- table-level work: staging, reviews, ingredients, trends,
  keywords, ingest, anchors, enrichment and data-quality checks.
* ``plans``     -- whole jobs and marts that read a folder of raw tables.
* ``streaming`` -- the landing-folder ingest as a Structured Streaming query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
