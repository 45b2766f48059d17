"""Play-by-play football analytics on Spark DataFrames.

Load plays from delivered CSV files or text tables into a typed play table,
manage that table, and compute season reports, per-team breakdowns, data
quality checks, approximate sketches and streaming totals. Every report is a
function from DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
