"""Scalar helpers that take and return Spark SQL expression strings.

Strings compose without a JVM call per node, which matters for expressions as large as a compiled
contract registry, and they work the same in ``selectExpr``, ``F.expr`` and ``spark.sql``.
"""
