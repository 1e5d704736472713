"""Row-level expressions.

Each function takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where``
or ``pyspark.sql.functions.expr``. They use only built-in functions, so they run inside the JVM.
"""
