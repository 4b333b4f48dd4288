"""Predefined queries: functions that take a SparkSession and an input folder and return a DataFrame.

Each starts from the raw inputs in a temporary warehouse, writes the same tables as its job, and reads the result back.
They are intended for ad hoc analysis and experiments; scheduled runs use `ledgerlake.jobs` on a persistent warehouse.

`sql/<name>.sql` holds the reference DuckDB SQL for the query of the same name.
"""
