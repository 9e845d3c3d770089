"""Row-level expression helpers.

Expressions are Spark SQL strings for use with `selectExpr`, `where` and `functions.expr`. Each rule
is sent to the JVM in a single call and runs there as generated code.
"""
