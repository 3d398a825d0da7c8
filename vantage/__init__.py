"""vantage: a Spark-native feature store and model-monitoring toolkit.

Raw credit tables go in; per-applicant features come out as timestamped
snapshot tables; point-in-time retrieval assembles training and scoring
frames that never see the future; Spark ML trains and scores; drift and data
quality are reported as ordinary DataFrames.

Layout:

* ``vantage.sources``   - reading, typed ingest, CSV export, the snapshot store
* ``vantage.functions`` - column-level helpers (safe ratios, time handling,
  statistical tail functions)
* ``vantage.operators`` - DataFrame-in, DataFrame-out building blocks
* ``vantage.plans``     - the named jobs, each a function ``(spark, root)``
* ``vantage.streaming`` - Structured Streaming jobs over scoring requests
"""

__all__ = ["schemas", "session"]
