"""wikitally: rank, enrich, label and account for wiki subjects with Spark.

The package is a set of plain functions from DataFrames to DataFrames
(``operators``, ``functions``), readers and writers at the edges
(``sources``), end-to-end jobs over a folder of tables (``plans``) and
incremental jobs on Structured Streaming (``streaming``).
"""

__version__ = "0.1.0"
