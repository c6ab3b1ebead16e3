"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions, usually column names, and returns a SQL expression. The result
can be used in `selectExpr`, `where` or `expr`, including inside higher-order function lambdas, and
is sent to the JVM in a single call regardless of its size.
"""
