"""Reusable DataFrame transformations, from row-level cleaning to skew-tolerant scans, joins and graph algorithms."""
