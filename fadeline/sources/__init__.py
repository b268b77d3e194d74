"""Readers for the input tables, the raw directory listing and raw cell files."""
