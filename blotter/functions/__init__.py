"""Scalar expressions for incident record fields.

Each function takes column names (or SQL expressions) and returns a Spark SQL string. The same
logic therefore works in ``selectExpr``, ``where``, ``F.expr`` and hand-written SQL steps, and a
long expression needs only one JVM call. Only built-in functions are used. None of them raises on
dirty input or depends on the session's time zone or ANSI mode.
"""
