"""Column formulas: distances, the hexagonal grid, plane geometry, rates and time.

They take column names, or any SQL expression, and use built-in functions only. Long formulas are
written as SQL text, which reaches the JVM in one call rather than one per arithmetic operator.
"""
