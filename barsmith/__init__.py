"""barsmith: market trade data to bars, feature tables, indicators and forecasts on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by stage:

* ``barsmith.sources``   landed exchange messages, history pages, keyed JSON records, tables
* ``barsmith.operators`` trade validation, imbalance / volume / time bars, feature tables
* ``barsmith.functions`` indicator column builders and exact-rounding helpers
* ``barsmith.plans``     batch jobs and model training / scoring built from the above
* ``barsmith.streaming`` Structured Streaming jobs with checkpointed keyed state
"""

__version__ = "0.1.0"
