"""Named queries: every public function here takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` unless ``folder`` is provided.

Queries that can be expressed in SQL have an adjacent ``*_SQL`` constant with a DuckDB reference implementation.
The reference SQL favours readability over performance, and the tests compare the query's output against it.
"""
