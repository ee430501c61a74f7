"""labelscope: clean, profile and classify labelled tables on Spark.

The library is a set of plain functions over Spark DataFrames, grouped by
what they do:

- ``labelscope.sources``: CSV and Parquet readers and writers, parsing of
  raw uploaded CSV lines.
- ``labelscope.operators``: cleaning, statistics, per-class distributions,
  feature preparation, classifier tuning and evaluation.
- ``labelscope.plans``: whole jobs built from the operators (clean a table,
  profile it, compare models) and the named queries over a data folder.
- ``labelscope.streaming``: the same cleaning, counting and scoring run as
  Structured Streaming queries over arriving files.
- ``labelscope.functions``: column expressions shared by all of the above.

Every operator takes column names as arguments, so nothing is tied to one
schema; the measurement schema used by the shipped jobs lives in
``labelscope.schema``.
"""

__version__ = "0.1.0"
