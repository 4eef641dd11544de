"""tessera: DataFrame-in, DataFrame-out analytics for tabular business data on Spark.

Subpackages:
  sources    -- reading and writing tables (parquet, CSV, workbooks, JDBC, partitioned marts)
  functions  -- column expressions (parsing, binning, UTC date parts)
  operators  -- reusable DataFrame operators (cleaning, encoding, aggregates, statistics, windows)
  models     -- splits, metrics, exact k-nearest-neighbour search and Spark ML learners
  plans      -- the named reports and jobs, one module per business domain
  streaming  -- Structured Streaming jobs over the booking feed
"""

__version__ = "0.1.0"
