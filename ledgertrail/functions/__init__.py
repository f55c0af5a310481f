"""Spark SQL expression builders for row-level rules.

Each function takes and returns SQL strings for use in `selectExpr`, `where` or `expr`. This lets a
rule be defined once and reused in both join conditions and higher-order array functions, and it
always runs in the JVM.
"""
