"""marketlens: market-event analytics on Spark.

Turns exchange ticks, blockchain transactions and news headlines into
point-in-time features, trains and compares price-direction classifiers,
scores live feeds with Structured Streaming, backtests the resulting
signals and builds dashboard and data-quality tables.

Sub-packages:

* ``functions`` - column expressions (parsing, time arithmetic, text).
* ``sources`` - schemas, table readers, keyed sinks and storage locations.
* ``operators`` - reusable DataFrame operators (ordered series work in
  time buckets, as-of joins, sentiment scoring, histograms, quantiles).
* ``plans`` - the jobs: features, training, models, backtests, reports.
* ``streaming`` - live-feed decoding, windows, stateful sinks.
"""

__version__ = "0.1.0"
