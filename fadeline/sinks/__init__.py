"""Parquet sinks: the per-cell store, reports and streaming output tables."""
