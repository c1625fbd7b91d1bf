"""cardwatch: card-payment fraud scoring and monitoring on Spark.

The package turns the fraud-model lifecycle into DataFrame jobs: ingest and
validate transactions, split them by time, fit preprocessing on the train
split, derive features, train boosted-tree classifiers with MLlib, evaluate
and gate them, score requests in batch or as a stream, explain scores, watch
for drift, evaluate alert rules over scraped metrics and decide when to
retrain.

Layout:

* ``sources``   - readers for the raw tables, request bodies and alert payloads.
* ``functions`` - column expressions (features, bands, series keys).
* ``operators`` - DataFrame-in / DataFrame-out building blocks.
* ``plans``     - named jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming forms of the monitoring and scoring jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
