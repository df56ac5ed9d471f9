"""Every job and report as a function of a session and a folder of input tables.

Each returns a DataFrame, and its further parameters have defaults. A job that stores tables does so in a new
lake in the shared scratch folder, so the input tables are never changed. Where a result can be stated in SQL,
``sql/`` holds an independent statement of it for DuckDB, which the tests compare it with.
"""
