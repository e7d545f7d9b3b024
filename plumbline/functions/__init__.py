"""SQL expression builders based on built-in Spark functions.

Each builder takes and returns Spark SQL expression strings, so one definition works in `selectExpr`, `where`,
`functions.expr` and SQL functions, and runs entirely in generated JVM code.
"""

Sql = str
