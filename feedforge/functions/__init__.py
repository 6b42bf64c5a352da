"""Builders of scalar Spark SQL expression strings for `selectExpr`, `where` and `expr`."""
