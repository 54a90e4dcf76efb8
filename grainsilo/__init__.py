"""grainsilo: Spark jobs for long-format grain and feed statistics.

The package reads statistics as a statistics office publishes them (one numeric
amount per commodity, attribute, geography, year, frequency and period), cleans
them, profiles their quality, builds production and demand balances, bands and
summarises production, forecasts prices, models demand and production levels,
and publishes result and report tables.  Every step is a DataFrame operator or a
``pyspark.ml`` pipeline, so the work stays distributed on the cluster.

Layout:

* ``grainsilo.functions`` - column expressions (text cleaning, number parsing,
  month encodings, latest-row ordering).
* ``grainsilo.sources`` - table, CSV, delivered-line and JDBC readers and the
  table writers.
* ``grainsilo.operators`` - DataFrame -> DataFrame operators.
* ``grainsilo.plans`` - the named jobs, each a function of ``(spark, base_dir)``.
* ``grainsilo.streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
