"""Structured Streaming versions of the exposure and sales building blocks.

Each function starts a streaming query over folders into which input files
land, and writes to an exactly-once sink guarded by a checkpoint folder, so
a stopped query resumes without loss or repetition.  A state store backed
by RocksDB (``spark.sql.streaming.stateStore.providerClass``) is
recommended for large state.
"""
