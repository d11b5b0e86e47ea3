"""Scalar expression helpers that take and return Spark SQL strings.

Use the results with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A SQL string needs
one JVM call per expression, whereas ``Column`` objects need several calls per operator, which
adds seconds to planning a report over a hundred sheet columns.
"""
