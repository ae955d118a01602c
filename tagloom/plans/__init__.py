"""Named queries over one data directory, each a function of ``(spark, data_dir)``.

Queries run the operators and jobs with the default parameters. A query that writes output uses a
new directory under ``spark.checkpoint.dir`` and returns the data read back from it. Where a result
can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the
tests compare the two.
"""
