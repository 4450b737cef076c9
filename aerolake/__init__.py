"""Air-quality analytics on Apache Spark.

The package turns raw air-quality API responses into bronze, silver and gold
tables and answers questions over them, all as lazy DataFrame plans:

* ``sources``   - landed tables, JSON envelopes, paged measurement responses
* ``functions`` - column expressions: time parsing, ozone AQI, risk bands
* ``operators`` - DataFrame -> DataFrame steps: enrichment, summaries,
  time-series features, evaluation and forecasting
* ``plans``     - the jobs a data team runs, each taking ``(spark, landing_dir)``
* ``streaming`` - Structured Streaming versions of the loads and summaries
"""

__version__ = "0.1.0"
