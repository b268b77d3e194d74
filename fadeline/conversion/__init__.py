"""Single-run, resumable and incremental conversions that write to a cell store.

An output directory contains the store under `samples/` and rejected data under `quarantine/`.
"""
