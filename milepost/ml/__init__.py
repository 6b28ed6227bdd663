"""Severity and clearance time models, with evaluation utilities."""
