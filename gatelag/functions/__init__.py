"""Row-level transformations built as Spark SQL expressions.

Each function takes SQL expression strings and returns one for `selectExpr`, `where` or `expr`.
They compile to Spark's built-in functions, so no Python UDFs are involved. Strings are used instead
of `Column` objects because every `Column` call is a JVM round trip, and the cleaning plan alone
would need thousands of them.
"""
