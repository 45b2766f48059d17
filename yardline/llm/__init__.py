"""Operators that prepare web text for language-model training, as Spark jobs.

Each module holds one operator, callable on any DataFrame with the columns it
names, and one job that applies it to a folder of tables.
"""
