"""Spark SQL expression builders. None triggers a Spark job, and all expressions are evaluated in the JVM."""
