"""Scoring and clustering models.

Models are fitted on exact counts and sums that Spark aggregates from all rows. Training therefore
takes few passes over the data and is deterministic regardless of how the input is partitioned.
"""
