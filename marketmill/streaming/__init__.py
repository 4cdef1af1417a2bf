"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Duplicate and late rows can arrive months later, and no row may be lost or counted twice. The
streams therefore use no watermark, and their state grows by one digest per distinct row; run them
with the RocksDB state store, as configured by `build_session`. Each job stores its tables and
checkpoints in one target directory and resumes from there on restart.
"""
