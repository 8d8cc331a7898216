"""Column expressions built from Spark's built-in functions only.

Nothing here runs Python per row: every helper returns a ``Column`` that
Catalyst can optimise and, where Spark supports it, compile with whole-stage
code generation.
"""
