"""Spark-native analytics for fleets of sensor-equipped waste containers.

Sub-packages:

* ``sources``   -- typed table scans and file sinks (Parquet, CSV, JSON, GeoJSON).
* ``functions`` -- Column-level building blocks: exact rounding, status, geometry, row sequences.
* ``operators`` -- DataFrame-in, DataFrame-out operators for ingest, rollups, spatial joins,
  fleet, route, citizen and forecasting analytics, and data-quality audits.
* ``streaming`` -- Structured Streaming versions of the ingest, state, alert, rollup and points jobs.
* ``plans``     -- named end-to-end jobs that take ``(spark, tables_root)`` and return a DataFrame.
"""

__version__ = "0.1.0"
