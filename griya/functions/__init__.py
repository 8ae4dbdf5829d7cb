"""Row-level transformations.

Except for the HTML parser, these functions take a SQL expression string, usually a column name, and
return a SQL expression string. The result can be passed to `selectExpr`, `where`, `expr` or `spark.sql`.
It is evaluated in the JVM and needs a single call from Python rather than one call per operator.
"""
