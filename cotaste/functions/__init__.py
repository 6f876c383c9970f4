"""Scalar expression builders. Each takes and returns Spark SQL strings for ``selectExpr``, ``where`` or ``F.expr``."""
