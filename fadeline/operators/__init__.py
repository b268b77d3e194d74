"""Reusable DataFrame operators for the conversions and analyses.

Sample-level operators take the samples and the cell key columns. They sort within a cycle, whose
size is bounded by the sampling rate, and never within a whole cell, whose size is unbounded.
Operations that span a whole cell use `scans`.
"""
