"""Analytics on unified samples: curves, data quality, cycle features and cell health.

Input samples use the unified column names and include a `cell_id`. Missing readings are null.
"""
