"""Spark jobs for versioned trade feeds and for the batch schedules that load them.

- ``functions``: column expressions
- ``operators``: DataFrame transformations
- ``sources``: readers and writers for files, tables and databases
- ``plans``: batch jobs that write their results to a data lake
- ``streaming``: Structured Streaming equivalents of the batch jobs
- ``models``: forecasting, scoring and segmentation models trained on the tables
- ``queries``: every job and report as a function taking a SparkSession and a data directory
"""

__version__ = "0.1.0"
