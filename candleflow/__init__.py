"""candleflow: market candle (OHLCV) extract, transform and load on Spark.

The package is organised by role:

* ``sources``   - readers and writers for the lake and warehouse tables
* ``functions`` - column expressions (parsing, symbols, UTC calendar parts)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs that read tables, compose operators and return or write results
* ``streaming`` - Structured Streaming forms of the transform and load jobs
"""

__version__ = "0.1.0"
