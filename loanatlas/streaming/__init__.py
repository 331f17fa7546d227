"""Tables that Structured Streaming updates incrementally as files arrive.

Rows may be duplicated or arrive arbitrarily late, and must still be counted exactly once. No
watermark can bound that delay, so state is stored in Parquet tables sorted by day or by key hash.
Each micro-batch reads only the days and hash slots of its rows and recomputes only the affected
keys.
"""
