"""Behaviour analytics on Spark.

DataFrame and Structured Streaming jobs for a shop's user-behaviour data:
session statistics and page funnels, category and product rankings, batch and
online recommendations, live ad-click statistics, web and mobile telemetry,
log ETL and monitoring, and call-record rollups.

Layout:

* ``sources``   -- typed readers and line parsers for the raw inputs
* ``functions`` -- reusable column expressions (times, text, JSON, ids)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``sinks``     -- writers: partitioned files, catalog tables, versioned merges
* ``streaming`` -- Structured Streaming jobs built from the same operators
* ``plans``     -- runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
