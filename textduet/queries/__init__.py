"""Named queries over a directory of the standard tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Where an exact SQL
equivalent exists, a ``*_SQL`` constant next to the function holds the DuckDB reference query, and
the tests compare their results.
"""
