"""Predefined queries over a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL``
constant after a function is its DuckDB reference query, written for readability rather than
scale. The tests check that both return the same result.
"""
