"""Structured Streaming jobs that keep tables up to date despite late or duplicate data.

Cyclers and gateways can deliver data hours late, and late readings must not be dropped, so these
jobs set no event-time watermark. Individual state entries do not grow with test duration, and
state is stored in RocksDB rather than on the heap.
"""
