"""Built-in queries and jobs that run on a data directory.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write output
also take a ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module's ``_sql`` counterpart holds the equivalent DuckDB SQL, used as a reference in tests.
"""
