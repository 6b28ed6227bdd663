"""Structured Streaming jobs over landing files and the live feed. All resume from a checkpoint."""
