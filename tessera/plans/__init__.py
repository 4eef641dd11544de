"""Named reports and jobs, composed from the operators, one module per business domain.

Each public function takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``), and returns a DataFrame.  The ``*_report`` style helpers
below them take DataFrames, so they can run on any source.
"""
