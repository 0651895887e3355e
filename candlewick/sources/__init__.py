"""Readers: Parquet tables, feed frames, broker envelopes, capture files and the serving table."""
