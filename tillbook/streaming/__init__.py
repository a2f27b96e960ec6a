"""Tables maintained incrementally with Structured Streaming.

Each job reads a source table that is either a directory of incoming Parquet files or a single
file. It processes the available data, stops, and returns its table; the next run resumes from the
checkpoint in the target. With ``poll_seconds`` set, the job keeps running instead.

Late data is never dropped, so no watermarks are used. Per-customer and per-order state lives in
Spark's state store. Per-row state, such as the IDs already counted, is stored in Parquet, where it
is much more compact.
"""
