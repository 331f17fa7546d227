"""Analyses implemented as DataFrame transformations.

Operators expect one row per application and per repayment, as provided by `LendingTables`.
Business thresholds are keyword arguments.
"""
