"""Ready-made queries: functions of a session and a source that wire tables to operators.

The source is an input folder or any `LendingTables`. Each plan names the columns that it reads, so
that only those are scanned and deduplicated.

Beside most modules lies one ending in `_sql`. It states the same results in plain DuckDB SQL,
without regard to scale, and the tests hold the two against each other.
"""
