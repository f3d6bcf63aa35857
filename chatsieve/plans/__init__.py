"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that run a full job write its outputs to a new scratch directory and return the saved data.
That directory only lasts for the lifetime of the application; call the job directly to keep the outputs.
Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used as a reference in tests.
"""
